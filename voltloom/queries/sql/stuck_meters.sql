-- uses: conform_meters
WITH moments AS (
    SELECT DISTINCT ON (meter_id, event_time) meter_id, event_time, voltage_v, current_a
    FROM conform_meters
    WHERE voltage_v IS NOT NULL AND current_a IS NOT NULL
    ORDER BY voltage_v DESC, current_a DESC
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY meter_id, voltage_v, current_a ORDER BY event_time) AS run
    FROM moments
)
SELECT meter_id, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS reading_count, voltage_v, current_a
FROM numbered
WHERE voltage_v <> 0
GROUP BY meter_id, voltage_v, current_a, run
HAVING reading_count >= 10
