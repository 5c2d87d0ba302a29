WITH states AS (
    SELECT id, scraped_at, CASE WHEN NOT removed THEN price END AS price, removed FROM typed_scrapes
    QUALIFY row_number() OVER (PARTITION BY id, scraped_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM states WINDOW over_time AS (PARTITION BY id ORDER BY scraped_at NULLS FIRST)
    QUALIFY price IS DISTINCT FROM lag(price) OVER over_time
         OR removed IS DISTINCT FROM lag(removed) OVER over_time
)
SELECT id, (row_number() OVER versions)::INT AS version, price, removed, scraped_at AS valid_from,
       lead(scraped_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY id ORDER BY scraped_at NULLS FIRST)
