WITH around AS (
    SELECT from_id, from_price, CASE WHEN id <> from_id THEN price END AS other_price
    FROM distances WHERE same_type AND distance <= 1 AND price > 0 AND from_price > 0
)
SELECT from_id AS id, from_price AS price, count(other_price) AS n_comparables,
       count(*) FILTER (other_price < from_price) AS n_cheaper,
       median(other_price::DOUBLE) AS median_price, from_price / median_price AS price_ratio
FROM around GROUP BY from_id, from_price
