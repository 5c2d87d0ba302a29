SELECT id, neighbourhood, city
FROM neighbourhood_map JOIN listings USING (id) WHERE neighbourhood IS NOT NULL
