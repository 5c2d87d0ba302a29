SELECT id, term, occurrences, occurrences / n_distinct AS tf FROM listing_terms WHERE term <> ''
