SELECT * FROM portfolios WHERE n_listings > 1
