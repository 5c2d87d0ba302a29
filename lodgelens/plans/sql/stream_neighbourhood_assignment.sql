WITH placed AS (
    SELECT update_id, updates.id, min(neighbourhood) AS neighbourhood
    FROM updates LEFT JOIN holding USING (update_id) WHERE NOT removed GROUP BY ALL
)
SELECT placed.*,
       CASE WHEN assigned.id IS NOT NULL
            THEN placed.neighbourhood IS DISTINCT FROM assigned.neighbourhood END AS moved
FROM placed LEFT JOIN assigned ON assigned.id = placed.id
