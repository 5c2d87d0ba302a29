SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, reviewer_id)::INT AS rank,
       reviewer_id, min(reviewer_name) AS reviewer_name, 3 * count(*) AS nights
FROM bookings GROUP BY city, reviewer_id QUALIFY rank <= 3
