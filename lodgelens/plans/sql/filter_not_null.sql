SELECT * FROM neighbourhood_map WHERE neighbourhood IS NOT NULL
