SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY number_of_common_amenities DESC NULLS LAST, id
       )::INT AS rank,
       id AS listing_id, name AS listing_name, number_of_common_amenities, distance, price, lat, lon
FROM open_nearby
WHERE origin = 'recorded' AND price < from_price * (1 + trunc(price_pct / 100)::HUGEINT)
QUALIFY rank <= top_n
