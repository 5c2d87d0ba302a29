SELECT * FROM listing_keywords WHERE rank <= 3
