SELECT avg(n_listings) AS avg_listings_per_host FROM portfolios
