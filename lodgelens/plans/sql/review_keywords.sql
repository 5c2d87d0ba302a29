WITH said AS (SELECT DISTINCT id, listing_id, comments FROM reviews WHERE comments <> ''),
pieces AS (
    SELECT listing_id, unnest(regexp_split_to_array(rtrim(comments, ', '), '[, ]')) AS piece
    FROM said WHERE rtrim(comments, ', ') <> ''
),
bags AS (
    SELECT listing_id, lower(regexp_replace(piece, '[^a-zA-Z0-9-]', '', 'g')) AS term,
           count(*) AS occurrences, count(*) OVER (PARTITION BY listing_id) AS n_distinct
    FROM pieces GROUP BY 1, 2
)
SELECT listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY occurrences / df DESC, term)::INT
           AS rank,
       term, occurrences / n_distinct * (SELECT count(DISTINCT listing_id) FROM said) / df AS score
FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM bags WHERE term <> '')
QUALIFY rank <= 10
