SELECT neighbourhood, term, score
FROM neighbourhood_keywords SEMI JOIN largest_neighbourhood USING (neighbourhood)
