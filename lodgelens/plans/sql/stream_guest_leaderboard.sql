SELECT city, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, reviewer_id)::INT AS rank,
       reviewer_id, 3 * count(*) AS nights
FROM (SELECT DISTINCT id, listing_id, reviewer_id, city FROM bookings)
GROUP BY city, reviewer_id QUALIFY rank <= 3
