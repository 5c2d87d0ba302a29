WITH bags AS (
    SELECT neighbourhood, term, sum(occurrences) AS occurrences,
           count(*) OVER (PARTITION BY neighbourhood) AS n_distinct
    FROM listing_terms JOIN assigned USING (id)
    WHERE neighbourhood IS NOT NULL
    GROUP BY neighbourhood, term
)
SELECT neighbourhood,
       row_number() OVER (PARTITION BY neighbourhood ORDER BY occurrences / df DESC, term)::INT
           AS rank,
       term, occurrences / n_distinct * n_documents / df AS score
FROM bags JOIN vocabulary USING (term) QUALIFY rank <= 100
