WITH open_days AS (
    SELECT DISTINCT listing_id, day FROM dated_calendar
    WHERE available = 'f' AND day BETWEEN DATE '2016-12-19' AND DATE '2017-01-08'
),
starts AS (
    SELECT a.listing_id, a.day FROM open_days a
    JOIN open_days b ON a.listing_id = b.listing_id AND b.day BETWEEN a.day AND a.day + 4
    GROUP BY ALL HAVING count(*) = 5
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY price, listing_id)::INT AS rank,
       listing_id, min(day) AS first_start, count(*)::INT AS n_starts, 5 * price AS stay_price
FROM starts JOIN homes ON id = listing_id WHERE price > 0 AND price < 110.5
GROUP BY city, listing_id, price QUALIFY rank <= 10
