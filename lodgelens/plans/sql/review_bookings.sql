SELECT id AS review_id, listing_id, day AS date, reviewer_id, reviewer_name, host_id, city, price
FROM bookings
