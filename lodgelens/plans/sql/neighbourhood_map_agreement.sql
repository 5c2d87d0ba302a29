WITH validated AS (
    SELECT city, id IN (SELECT id FROM drawn) AS is_drawn,
           id IN (SELECT id FROM neighbourhood_map WHERE neighbourhood IS NOT NULL) AS is_declared,
           id IN (SELECT id FROM drawn JOIN neighbourhood_map USING (id, neighbourhood)) AS agrees
    FROM listings
)
SELECT city, count(*) FILTER (agrees) AS n_agree,
       count(*) FILTER (is_drawn AND is_declared AND NOT agrees) AS n_disagree,
       count(*) FILTER (is_drawn AND NOT is_declared) AS n_drawn_only,
       count(*) FILTER (is_declared AND NOT is_drawn) AS n_declared_only,
       count(*) FILTER (NOT is_drawn AND NOT is_declared) AS n_neither,
       n_agree / nullif(n_agree + n_disagree, 0) AS agreement
FROM validated GROUP BY city
