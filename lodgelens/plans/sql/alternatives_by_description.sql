WITH weights AS (
    SELECT id, term,
           occurrences / df / sqrt(sum((occurrences / df) ** 2) OVER (PARTITION BY id)) AS weight
    FROM listing_terms JOIN vocabulary USING (term)
),
compared AS (
    SELECT request_id, top_n, c.id, coalesce(fsum(a.weight * b.weight), 0) AS similarity
    FROM candidates c
    LEFT JOIN weights a ON a.id = c.from_id
    LEFT JOIN weights b ON b.id = c.id AND b.term = a.term
    WHERE origin = 'recorded'
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 12) DESC, id)::INT
           AS rank,
       id AS listing_id, similarity
FROM compared QUALIFY rank <= top_n
