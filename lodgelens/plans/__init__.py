"""Predefined queries. Each takes a SparkSession and a Parquet directory and returns a DataFrame.

Each query runs an analysis, job or model with fixed arguments. For jobs that read raw input files,
the query first stages the tables in that format. Where a result can be expressed in SQL,
``sql/<query>.sql`` holds the reference definition.
"""
