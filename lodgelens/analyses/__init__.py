"""Rental analyses, implemented as transformations of typed DataFrames."""
