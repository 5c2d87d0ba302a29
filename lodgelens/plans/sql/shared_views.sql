-- Views that the definitions share. Each definition is run as a subquery beneath them.
WITH
scrapes AS (
    SELECT NULL::BIGINT AS update_id, id, NULL::TIMESTAMPTZ AS scraped_at, false AS removed,
           host_id, host_name, name, city, room_type, price, reviews_per_month, latitude,
           longitude, amenities, description
    FROM listings
    UNION ALL BY NAME
    SELECT DISTINCT * FROM listing_updates
),
numeric_scrapes AS (
    SELECT * EXCLUDE (price, reviews_per_month, latitude, longitude),
           try_cast(replace(regexp_extract(price, '^\$([0-9][0-9,]*)', 1), ',', '') AS BIGINT)
               AS price,
           try_cast(regexp_extract(reviews_per_month, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS rate,
           coalesce(try_cast(
               regexp_extract(reviews_per_month, '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(30, 15)
           ), 0) AS exact_rate,
           try_cast(regexp_extract(latitude, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS any_lat,
           try_cast(regexp_extract(longitude, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS any_lon
    FROM scrapes
),
typed_scrapes AS (
    SELECT *,
           CASE WHEN abs(any_lat) <= 90 THEN any_lat END AS lat,
           CASE WHEN abs(any_lon) <= 180 THEN any_lon END AS lon,
           coalesce(rate, 0) / 0.7 * 12 AS yearly_nights,
           CASE WHEN regexp_full_match(amenities, ',+') THEN [] ELSE list_transform(
               string_split(rtrim(amenities, ','), ','),
               lambda piece: lower(trim(regexp_replace(piece, '[^a-zA-Z0-9 -]', '', 'g')))
           ) END AS items,
           CASE WHEN regexp_full_match(description, '[, ]+') THEN [] ELSE list_transform(
               regexp_split_to_array(rtrim(nullif(description, ''), ', '), '[, ]'),
               lambda piece: lower(regexp_replace(piece, '[^a-zA-Z0-9-]', '', 'g'))
           ) END AS tokens
    FROM numeric_scrapes
),
homes AS (SELECT * FROM typed_scrapes WHERE update_id IS NULL),
updates AS (SELECT * FROM typed_scrapes WHERE update_id IS NOT NULL),
current_homes AS (
    SELECT * FROM typed_scrapes
    QUALIFY NOT removed AND row_number() OVER (
        PARTITION BY id ORDER BY scraped_at DESC NULLS LAST, update_id DESC
    ) = 1
),
located AS (
    SELECT id, name, room_type, price, lat, lon FROM homes WHERE lat + lon IS NOT NULL
),
distances AS NOT MATERIALIZED (
    SELECT a.id AS from_id, a.price AS from_price, a.room_type = b.room_type AS same_type, b.*,
           2 * 6372.8 * asin(least(1, sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + sin(radians(b.lon - a.lon) / 2) ** 2 * cos(radians(a.lat)) * cos(radians(b.lat))
           ))) AS distance
    FROM located a JOIN located b ON true
),

-- Calendar and reviews.
dated_calendar AS (
    SELECT *, try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day
    FROM calendar_days
),
nights AS (
    SELECT listing_id AS id, count(*) AS nights FROM calendar_days WHERE available = 't' GROUP BY 1
),
listing_days AS (
    SELECT id, city, price, day, bool_or(available = 't') AS booked
    FROM dated_calendar JOIN homes ON id = listing_id
    WHERE day IS NOT NULL AND available IN ('t', 'f')
    GROUP BY ALL
),
host_incomes AS (
    SELECT city, host_id, min(host_name) AS host_name, count(*) AS n_listings,
           sum(nights)::BIGINT AS nights, sum(price * nights)::BIGINT AS income,
           row_number() OVER (PARTITION BY city ORDER BY sum(price * nights) DESC, host_id)::INT
               AS rank
    FROM homes JOIN nights USING (id)
    WHERE price IS NOT NULL
    GROUP BY city, host_id
),
portfolios AS (SELECT host_id, count(*) AS n_listings FROM listings GROUP BY 1),
dated_reviews AS (
    SELECT *, try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day
    FROM reviews
),
bookings AS (
    SELECT r.*, host_id, city, price FROM dated_reviews r JOIN homes ON homes.id = listing_id
),

-- The rankings of the reports, in which empty text is null.
reported_hosts AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY income DESC, host_id)::INT AS rank
    FROM (
        SELECT nullif(city, '') AS city, host_id, min(nullif(host_name, '')) AS host_name,
               sum(price * nights)::BIGINT AS income
        FROM homes JOIN nights USING (id) WHERE price IS NOT NULL GROUP BY 1, 2
    )
    QUALIFY rank <= 3
),
reported_guests AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY value DESC, reviewer_id)::INT AS rank
    FROM (
        SELECT nullif(city, '') AS city, reviewer_id,
               min(nullif(reviewer_name, '')) AS reviewer_name, 3 * count(*) AS value
        FROM bookings GROUP BY 1, 2
    )
    QUALIFY rank <= 3
),

-- Words.
listing_terms AS (
    SELECT id, term, count(*) AS occurrences, count(*) OVER (PARTITION BY id) AS n_distinct
    FROM (SELECT id, unnest(tokens) AS term FROM homes)
    GROUP BY id, term
),
vocabulary AS (
    SELECT term, count(*) AS df, (SELECT count(tokens) FROM homes) AS n_documents
    FROM listing_terms WHERE term <> '' GROUP BY term
),
listing_keywords AS (
    SELECT id,
           row_number() OVER (PARTITION BY id ORDER BY occurrences / df DESC, term)::INT AS rank,
           term, occurrences / n_distinct * n_documents / df AS score
    FROM listing_terms JOIN vocabulary USING (term)
    QUALIFY rank <= 100
),
neighbourhood_terms AS (
    SELECT neighbourhood, term, sum(occurrences)::BIGINT AS occurrences,
           count(DISTINCT id) AS n_listings,
           count(*) OVER (PARTITION BY neighbourhood) AS n_distinct
    FROM listing_terms JOIN neighbourhood_map USING (id)
    WHERE neighbourhood <> ''
    GROUP BY neighbourhood, term
),
neighbourhood_keywords AS (
    SELECT neighbourhood,
           row_number() OVER (PARTITION BY neighbourhood ORDER BY occurrences / df DESC, term)::INT
               AS rank,
           term, occurrences / n_distinct * n_documents / df AS score
    FROM neighbourhood_terms JOIN vocabulary USING (term)
    QUALIFY rank <= 100
),
neighbourhood_corpus_keywords AS (
    SELECT neighbourhood,
           row_number() OVER (PARTITION BY neighbourhood ORDER BY occurrences / df DESC, term)::INT
               AS rank,
           term,
           occurrences / n_distinct / df * (
               SELECT count(DISTINCT neighbourhood) FROM neighbourhood_map JOIN listings USING (id)
               WHERE neighbourhood <> '' AND description <> ''
           ) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM neighbourhood_terms)
    WHERE term <> ''
    QUALIFY rank <= 100
),
longest_described AS (
    SELECT id FROM listings ORDER BY length(description) DESC NULLS LAST, id LIMIT 1
),
largest_neighbourhood AS (
    SELECT neighbourhood FROM neighbourhood_map WHERE neighbourhood <> ''
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),

-- Boundaries.
features AS (
    SELECT city, (place - 1)::INT AS feature_no,
           feature ->> '$.properties.neighbourhood' AS neighbourhood,
           feature ->> '$.geometry.type' AS geometry_type,
           feature -> '$.geometry.coordinates' AS coordinates
    FROM (
        SELECT city, unnest(listed) AS feature, generate_subscripts(listed, 1) AS place
        FROM (
            SELECT city, try_cast(geojson AS JSON) -> '$.features[*]' AS listed FROM boundary_files
        )
    )
),
polygons AS (
    SELECT city, feature_no, (generate_subscripts(shapes, 1) - 1)::INT AS polygon_no,
           neighbourhood, unnest(shapes) AS rings
    FROM (
        SELECT *, CASE geometry_type
            WHEN 'Polygon' THEN [try_cast(coordinates AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(coordinates AS DOUBLE[][][][])
        END AS shapes
        FROM features
    )
),
edges AS (
    SELECT * EXCLUDE (ring, vertex), ring[vertex][1] AS x0, ring[vertex][2] AS y0,
           ring[vertex % len(ring) + 1][1] AS x1, ring[vertex % len(ring) + 1][2] AS y1
    FROM (
        SELECT *, generate_subscripts(ring, 1) AS vertex
        FROM (
            SELECT * EXCLUDE (rings), unnest(rings) AS ring,
                   generate_subscripts(rings, 1) AS ring_no
            FROM polygons
        )
    )
),
holding AS (
    SELECT update_id, id, edges.city, feature_no, polygon_no, neighbourhood
    FROM typed_scrapes JOIN edges ON least(x0, x1) < lon AND lon <= greatest(x0, x1)
    WHERE y0 + (lon - x0) * (y1 - y0) / (x1 - x0) < lat
    GROUP BY ALL HAVING count(*) % 2 = 1
),
drawn AS (SELECT * FROM holding WHERE update_id IS NULL AND neighbourhood IS NOT NULL),
assigned AS (
    SELECT id, min(neighbourhood) AS neighbourhood, count(DISTINCT neighbourhood)::INT AS n_matches
    FROM listings LEFT JOIN drawn USING (id) GROUP BY id
),

-- Alternatives. Besides the recorded requests there is one for the first listing, and one for
-- each listing that is full on the peak night.
open_nights AS (SELECT DISTINCT listing_id AS id, date FROM calendar_days WHERE available = 'f'),
requests AS (SELECT DISTINCT * FROM alternative_requests),
all_requests AS (
    SELECT 'recorded' AS origin, request_id, listing_id, date, price_pct, max_km, top_n
    FROM requests
    UNION ALL
    SELECT 'first', min(id), min(id), '2016-12-29', 10, 10, 10 FROM listings
    UNION ALL
    SELECT 'full', listing_id, listing_id, date, 10, 2, 10 FROM calendar_days
    WHERE date = '2016-12-29' AND available IN ('t', 'f')
    GROUP BY listing_id, date HAVING min(available) = 't'
),
amenity_lists AS (SELECT id, CASE WHEN amenities <> '' THEN items END AS items FROM homes),
open_nearby AS (
    SELECT r.*, d.*, (
               CASE WHEN a.items IS NOT NULL AND b.items IS NOT NULL THEN coalesce(list_sum(
                   list_transform(list_distinct(a.items), lambda item: least(
                       len(list_filter(a.items, lambda other: other = item)),
                       len(list_filter(b.items, lambda other: other = item))
                   ))
               ), 0) END
           )::INT AS number_of_common_amenities
    FROM all_requests r
    JOIN distances d ON from_id = listing_id AND same_type AND distance <= max_km
    JOIN open_nights o ON o.id = d.id AND o.date = r.date
    JOIN amenity_lists a ON a.id = from_id
    JOIN amenity_lists b ON b.id = d.id
),
candidates AS (
    SELECT * FROM open_nearby
    WHERE id <> from_id AND 100 * price::HUGEINT < from_price * (100 + price_pct::HUGEINT)
),
alternatives AS (
    SELECT origin, request_id,
           row_number() OVER (
               PARTITION BY origin, request_id
               ORDER BY number_of_common_amenities DESC NULLS LAST, id
           )::INT AS rank,
           id AS listing_id, name AS listing_name, number_of_common_amenities, distance, price,
           lat, lon
    FROM candidates QUALIFY rank <= top_n
)
