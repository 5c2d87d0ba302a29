SELECT * FROM listing_keywords
