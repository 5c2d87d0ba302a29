"""Recommend alternatives to a reference listing, called the anchor.

A candidate must have the anchor's room type, be available on the date, cost strictly less than the
anchor's price plus a margin, and lie within the search radius, regardless of city. Null values fail
these filters. Candidates are ranked by similarity to the anchor, with ties broken by id.
"""
