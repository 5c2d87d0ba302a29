WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY listing_id) AS n_guests
    FROM (SELECT DISTINCT listing_id, reviewer_id FROM bookings)
)
SELECT a.listing_id AS id,
       row_number() OVER (PARTITION BY a.listing_id ORDER BY count(*) DESC, b.listing_id)::INT
           AS rank,
       b.listing_id AS other_id, count(*) AS shared_guests,
       count(*) / (a.n_guests + b.n_guests - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id
GROUP BY a.listing_id, b.listing_id, a.n_guests, b.n_guests HAVING count(*) >= 2
QUALIFY rank <= 10
