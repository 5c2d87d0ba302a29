SELECT reviewer_id, min(reviewer_name) AS reviewer_name, (3 * sum(price))::BIGINT AS spent
FROM bookings GROUP BY reviewer_id HAVING spent IS NOT NULL
ORDER BY spent DESC, reviewer_id LIMIT 1
