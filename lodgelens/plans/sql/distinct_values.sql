SELECT DISTINCT city FROM listings
