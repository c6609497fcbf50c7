-- uses: conform_meters
WITH moments AS (
    SELECT meter_id, event_time, max(transformer_id) AS transformer_id
    FROM conform_meters GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY meter_id, transformer_id ORDER BY event_time) AS run
    FROM moments
), periods AS (
    SELECT meter_id, transformer_id, min(event_time) AS valid_from, count(*) AS moment_count
    FROM numbered GROUP BY meter_id, transformer_id, run
)
SELECT meter_id, transformer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY meter_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current, moment_count
FROM periods
