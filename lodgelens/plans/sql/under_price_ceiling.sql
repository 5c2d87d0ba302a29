SELECT b.update_id, id, 100 * b.price < 110 * a.price AS under_ceiling
FROM homes a JOIN updates b USING (id) WHERE NOT b.removed
