SELECT id AS listing_id, name AS listing_name, price, lat, lon FROM homes
