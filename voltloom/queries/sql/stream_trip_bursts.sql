-- uses: distinct_trips
WITH marked AS (
    SELECT *, (
        trip_time - INTERVAL 15 MINUTE
        <= lag(trip_time) OVER (PARTITION BY transformer_id ORDER BY trip_time)
    ) IS NOT TRUE AS opens
    FROM distinct_trips
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY transformer_id ORDER BY trip_time) AS burst
    FROM marked
)
SELECT transformer_id, min(trip_time) AS first_trip_time, max(trip_time) AS last_trip_time,
    count(*) AS trip_count
FROM numbered
GROUP BY transformer_id, burst
HAVING trip_count >= 3
    AND last_trip_time <= (SELECT max(trip_time) - INTERVAL 30 MINUTE FROM distinct_trips)
