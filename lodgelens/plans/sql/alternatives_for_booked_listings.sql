SELECT request_id AS anchor_id, rank, listing_id, number_of_common_amenities, distance, price
FROM alternatives WHERE origin = 'full'
