WITH open_days AS (
    SELECT DISTINCT listing_id AS id, date, day FROM dated_calendar WHERE available = 'f'
),
starts AS (
    SELECT a.id, a.date
    FROM open_days a
    JOIN open_days b ON b.id = a.id AND b.day = a.day + 1
    JOIN open_days c ON c.id = a.id AND c.day = a.day + 2
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY number_of_common_amenities DESC NULLS LAST, id
       )::INT AS rank,
       id AS listing_id, number_of_common_amenities, distance, 3 * price AS stay_price
FROM candidates SEMI JOIN starts USING (id, date)
WHERE origin = 'recorded'
QUALIFY rank <= top_n
