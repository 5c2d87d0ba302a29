WITH matches AS (
    SELECT id, sum(occurrences / n_distinct * n_documents / df) AS score
    FROM listing_terms JOIN vocabulary USING (term)
    WHERE term IN ('quiet', 'garden', 'wi-fi')
    GROUP BY id HAVING count(*) = 3
)
SELECT id, city, score,
       row_number() OVER (PARTITION BY city ORDER BY round(score, 9) DESC, id)::INT AS rank
FROM matches JOIN listings USING (id)
