SELECT * EXCLUDE (origin, request_id, rank) FROM alternatives WHERE origin = 'first'
