SELECT * FROM neighbourhood_keywords
