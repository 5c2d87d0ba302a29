WITH found AS (
    SELECT request_id, list(listing_id ORDER BY rank) AS ids
    FROM alternatives WHERE origin = 'recorded' GROUP BY request_id
)
SELECT request_id,
       CASE WHEN listing_id NOT IN (SELECT id FROM listings) THEN 'unknown_listing'
            WHEN ids IS NULL THEN 'none' ELSE 'ok' END AS status,
       coalesce(ids, []) AS alternatives
FROM requests LEFT JOIN found USING (request_id)
