SELECT from_id AS id,
       row_number() OVER (PARTITION BY from_id ORDER BY round(distance, 9), d.id)::INT AS rank,
       d.id AS rival_id, distance
FROM distances d WHERE d.id <> from_id AND same_type AND distance <= 10
QUALIFY rank <= 5
