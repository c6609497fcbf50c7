-- uses: distinct_trips, transformer_distances
WITH RECURSIVE counts AS (
    SELECT transformer_id, count(*) AS trip_count FROM distinct_trips GROUP BY ALL
), prone AS (
    FROM counts WHERE trip_count >= (SELECT avg(trip_count) FROM counts)
), links AS (
    SELECT here, there FROM transformer_distances
    WHERE metres <= 1000 AND here IN (SELECT transformer_id FROM prone)
        AND there IN (SELECT transformer_id FROM prone)
), reach AS (
    FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT a.transformer_id, a.trip_count, min(there) AS hotspot_id, count(*) AS hotspot_size,
    sum(b.trip_count)::BIGINT AS hotspot_trips
FROM reach
JOIN prone a ON a.transformer_id = here
JOIN prone b ON b.transformer_id = there
GROUP BY ALL
