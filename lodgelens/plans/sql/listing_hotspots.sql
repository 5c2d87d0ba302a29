WITH RECURSIVE close AS (SELECT from_id, id FROM distances WHERE distance <= 0.15),
core AS (SELECT id FROM close GROUP BY id HAVING count(*) >= 5),
reached(id, source) AS (
    SELECT id, id FROM core
    UNION
    SELECT close.id, source FROM reached JOIN close ON from_id = reached.id
    WHERE close.id IN (SELECT id FROM core) AND source < close.id
),
hotspots AS (SELECT id AS from_id, min(source) AS hotspot_id FROM reached GROUP BY id)
SELECT id,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN count(hotspot_id) > 0 THEN 'border' ELSE 'noise' END
           AS kind,
       min(hotspot_id) AS hotspot_id
FROM close LEFT JOIN hotspots USING (from_id) GROUP BY id
