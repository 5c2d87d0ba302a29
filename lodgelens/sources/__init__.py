"""Readers and writers for Parquet tables, TSV files, GeoJSON and stored results."""
