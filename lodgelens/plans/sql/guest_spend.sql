SELECT reviewer_id, min(reviewer_name) AS reviewer_name, count(*) AS n_bookings,
       (3 * sum(price))::BIGINT AS spent,
       row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, reviewer_id) AS rank
FROM bookings GROUP BY reviewer_id
