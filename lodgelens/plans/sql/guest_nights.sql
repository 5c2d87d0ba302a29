SELECT city, reviewer_id, min(reviewer_name) AS reviewer_name, 3 * count(*) AS nights
FROM bookings GROUP BY ALL
