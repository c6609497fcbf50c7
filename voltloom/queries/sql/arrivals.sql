SELECT 'meter_readings' AS feed, event_time, ingestion_time,
    meter_id IS NULL OR transformer_id IS NULL AS lacks_id,
    row_number() OVER (
        PARTITION BY meter_id, transformer_id, event_time, voltage_v, current_a, power_kw,
            power_factor, energy_kwh_interval
        ORDER BY ingestion_time
    ) AS arrival_no
FROM meter_readings
UNION ALL
SELECT 'transformer_snapshots', event_time, ingestion_time, transformer_id IS NULL,
    row_number() OVER (
        PARTITION BY transformer_id, event_time, load_kw, capacity_kva, status
        ORDER BY ingestion_time
    )
FROM transformer_snapshots
UNION ALL
SELECT 'grid_events', event_time, ingestion_time, event_id IS NULL OR asset_id IS NULL,
    row_number() OVER (
        PARTITION BY event_id, asset_type, asset_id, event_type, event_time ORDER BY ingestion_time
    )
FROM grid_events
