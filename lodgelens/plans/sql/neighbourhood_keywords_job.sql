SELECT * FROM neighbourhood_keywords SEMI JOIN largest_neighbourhood USING (neighbourhood)
