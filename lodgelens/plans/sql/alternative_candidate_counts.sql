WITH tested AS (
    SELECT request_id, c.id, o.id IS NOT NULL AS is_open,
           100 * c.price::HUGEINT < anchor.price * (100 + price_pct::HUGEINT) AS affordable
    FROM requests r
    LEFT JOIN homes anchor ON anchor.id = listing_id
    LEFT JOIN homes c ON c.room_type = anchor.room_type AND c.id <> anchor.id
    LEFT JOIN open_nights o ON o.id = c.id AND o.date = r.date
)
SELECT request_id, count(id) AS n_same_type, count(*) FILTER (affordable) AS n_affordable,
       count(*) FILTER (affordable AND is_open) AS n_open,
       (
           SELECT count(*) FROM candidates c
           WHERE origin = 'recorded' AND c.request_id = tested.request_id
       ) AS n_near
FROM tested GROUP BY request_id
