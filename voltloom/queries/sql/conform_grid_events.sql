SELECT event_id, asset_id AS transformer_id, asset_type, event_type,
    CASE event_type
        WHEN 'breaker_trip' THEN 'outage_start'
        WHEN 'breaker_reclose' THEN 'outage_end'
        ELSE 'unknown'
    END AS event_direction,
    event_type IS NOT DISTINCT FROM 'breaker_trip' AS is_trip, event_time, ingestion_time
FROM grid_events
WHERE event_id IS NOT NULL AND asset_id IS NOT NULL AND event_time IS NOT NULL
