SELECT id, try_cast(regexp_extract(COLUMNS(* EXCLUDE (id)), '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
FROM (SELECT id, accommodates, bathrooms, square_feet, reviews_per_month FROM listings)
