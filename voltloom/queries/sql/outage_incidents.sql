-- uses: distinct_trips, transformer_distances
WITH RECURSIVE trips AS (
    SELECT *, row_number() OVER (ORDER BY trip_time, transformer_id) AS trip FROM distinct_trips
), near AS (
    SELECT here, there FROM transformer_distances WHERE metres <= 1000
    UNION
    SELECT transformer_id, transformer_id FROM trips
), links AS (
    SELECT a.trip AS source, b.trip AS target
    FROM trips a
    JOIN near ON here = a.transformer_id
    JOIN trips b ON b.transformer_id = there
        AND abs(epoch_us(a.trip_time) - epoch_us(b.trip_time)) <= 60000000
), reach AS (
    FROM links
    UNION
    SELECT reach.source, links.target FROM reach JOIN links ON links.source = reach.target
)
SELECT a.transformer_id, a.trip_time, min(b.trip_time) AS incident_start,
    arg_min(b.transformer_id, b.trip) AS origin_transformer_id, count(*) AS incident_trips,
    count(DISTINCT b.transformer_id) AS incident_transformers
FROM reach
JOIN trips a ON a.trip = source
JOIN trips b ON b.trip = target
GROUP BY ALL
