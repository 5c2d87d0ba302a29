SELECT neighbourhood, term, occurrences, n_listings FROM neighbourhood_terms WHERE term <> ''
