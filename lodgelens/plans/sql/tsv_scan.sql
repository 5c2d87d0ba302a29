SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM listings
