WITH active AS (
    SELECT reviewer_id, day,
           date_trunc('month', min(day) OVER (PARTITION BY reviewer_id))::DATE AS cohort
    FROM dated_reviews WHERE day IS NOT NULL
),
counted AS (
    SELECT cohort, date_diff('month', cohort, day)::INT AS months_since,
           count(DISTINCT reviewer_id) AS n_guests
    FROM active GROUP BY ALL
)
SELECT *, n_guests / first(n_guests) OVER (PARTITION BY cohort ORDER BY months_since) AS retention
FROM counted
