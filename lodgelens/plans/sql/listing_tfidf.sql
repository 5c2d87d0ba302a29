SELECT id, term, score FROM listing_keywords SEMI JOIN longest_described USING (id)
