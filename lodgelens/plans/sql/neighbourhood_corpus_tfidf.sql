SELECT neighbourhood, term, score
FROM neighbourhood_corpus_keywords SEMI JOIN largest_neighbourhood USING (neighbourhood)
