WITH scraped AS (
    SELECT id, epoch_us(scraped_at) AS since, city, CASE WHEN NOT removed THEN price END AS price
    FROM updates QUALIFY row_number() OVER (PARTITION BY id, scraped_at ORDER BY update_id DESC) = 1
),
booked AS (
    SELECT listing_id, day, epoch_us(day::TIMESTAMP) AS midnight
    FROM dated_calendar WHERE available = 't' AND day IS NOT NULL
),
priced AS (
    SELECT if(h.id IS NULL, s.city, h.city) AS city, date_trunc('month', day)::DATE AS month,
           h.price AS old_price, if(s.id IS NULL, h.price, s.price) AS new_price
    FROM booked
    ASOF LEFT JOIN scraped s ON s.id = listing_id AND midnight >= since
    LEFT JOIN homes h ON h.id = listing_id
)
SELECT city, month, coalesce(sum(old_price), 0)::BIGINT AS reported,
       coalesce(sum(new_price - old_price), 0)::BIGINT AS repriced,
       coalesce(sum(new_price) FILTER (old_price IS NULL), 0)::BIGINT AS gained,
       coalesce(sum(old_price) FILTER (new_price IS NULL), 0)::BIGINT AS lost,
       coalesce(sum(new_price), 0)::BIGINT AS restated
FROM priced WHERE coalesce(old_price, new_price) IS NOT NULL GROUP BY city, month
