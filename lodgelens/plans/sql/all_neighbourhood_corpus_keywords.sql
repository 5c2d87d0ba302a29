SELECT * FROM neighbourhood_corpus_keywords
