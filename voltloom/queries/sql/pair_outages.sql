-- uses: conform_grid_events
WITH numbered AS (
    SELECT *, epoch(date_trunc('second', event_time)) AS whole_seconds,
        row_number() OVER (PARTITION BY transformer_id, event_type ORDER BY event_time, event_id)
            AS nth
    FROM conform_grid_events
)
SELECT t.event_id AS trip_event_id, r.event_id AS reclose_event_id, t.transformer_id,
    t.event_time AS outage_start, r.event_time AS outage_end,
    round((r.whole_seconds - t.whole_seconds) * 100 / 60) / 100 AS duration_minutes
FROM (FROM numbered WHERE is_trip) t
LEFT JOIN (FROM numbered WHERE event_direction = 'outage_end') r USING (transformer_id, nth)
