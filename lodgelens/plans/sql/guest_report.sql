SELECT 'top_guests' AS section, city, rank, reviewer_id, reviewer_name, value FROM reported_guests
UNION ALL (
    SELECT 'top_spender', NULL, 1, reviewer_id, min(nullif(reviewer_name, '')),
           (3 * sum(price))::BIGINT AS value
    FROM bookings GROUP BY reviewer_id HAVING value IS NOT NULL
    ORDER BY value DESC, reviewer_id LIMIT 1
)
