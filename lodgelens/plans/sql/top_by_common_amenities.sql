WITH tallies AS (
    SELECT id, item, count(*) AS n
    FROM (SELECT id, unnest(items) AS item FROM amenity_lists) GROUP BY ALL
),
counted AS (
    SELECT c.id, CASE WHEN c.amenities <> '' AND anchor.amenities <> '' THEN (
               SELECT coalesce(sum(least(a.n, b.n)), 0) FROM tallies a JOIN tallies b USING (item)
               WHERE a.id = anchor.id AND b.id = c.id
           ) END::INT AS number_of_common_amenities
    FROM homes c JOIN (SELECT * FROM homes ORDER BY id LIMIT 1) anchor USING (room_type)
    WHERE c.id <> anchor.id AND 100 * c.price < 110 * anchor.price
)
SELECT row_number() OVER (ORDER BY number_of_common_amenities DESC NULLS LAST, id)::INT AS rank, *
FROM counted QUALIFY rank <= 10
