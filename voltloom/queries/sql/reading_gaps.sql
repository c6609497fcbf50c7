-- uses: conform_meters
WITH neighbours AS (
    SELECT meter_id, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY meter_id ORDER BY event_time) AS gap_end
    FROM (SELECT DISTINCT meter_id, event_time FROM conform_meters)
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds,
    round(gap_seconds / 30)::BIGINT - 1 AS missed_readings
FROM neighbours
WHERE gap_seconds > 60
