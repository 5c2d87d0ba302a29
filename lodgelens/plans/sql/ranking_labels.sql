SELECT 'hosts' AS kind, city,
       string_agg(coalesce(host_name, 'null') || ' ($' || income || ')', ', ' ORDER BY rank)
           AS label
FROM reported_hosts GROUP BY city
UNION ALL
SELECT 'guests', city,
       string_agg(coalesce(reviewer_name, 'null') || ' (' || value || ')', ', ' ORDER BY rank)
FROM reported_guests GROUP BY city
