-- uses: conform_meters
WITH moments AS (
    SELECT meter_id, event_time, max(voltage_v) AS volts,
        CASE WHEN volts > 0 AND volts < 220 THEN 'sag' WHEN volts > 240 THEN 'swell' END AS kind
    FROM conform_meters WHERE voltage_v IS NOT NULL GROUP BY meter_id, event_time
), marked AS (
    SELECT *, (
        kind = lag(kind) OVER series
        AND event_time <= lag(event_time) OVER series + INTERVAL 90 SECOND
    ) IS NOT TRUE AS opens
    FROM moments
    WINDOW series AS (PARTITION BY meter_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY meter_id ORDER BY event_time) AS excursion
    FROM marked WHERE kind IS NOT NULL
)
SELECT meter_id, kind, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS moment_count, if(kind = 'sag', min(volts), max(volts)) AS extreme_voltage_v
FROM numbered
GROUP BY meter_id, kind, excursion
