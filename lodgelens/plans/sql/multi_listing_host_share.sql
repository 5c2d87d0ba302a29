SELECT avg((n_listings > 1)::INT) AS multi_listing_share FROM portfolios
