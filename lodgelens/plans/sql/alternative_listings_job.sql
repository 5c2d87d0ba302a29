SELECT * EXCLUDE (origin, request_id) REPLACE (nullif(listing_name, '') AS listing_name)
FROM alternatives WHERE origin = 'first'
