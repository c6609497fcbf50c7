WITH checked AS (
    SELECT 'meter_readings' AS feed, ingestion_time, [
        if(meter_id IS NULL, 'valid_meter_id', NULL),
        if(transformer_id IS NULL, 'valid_transformer_id', NULL),
        if(event_time IS NULL, 'valid_event_time', NULL)
    ] AS broken
    FROM meter_readings
    UNION ALL
    SELECT 'transformer_snapshots', ingestion_time, [
        if(transformer_id IS NULL, 'valid_transformer_id', NULL),
        if(event_time IS NULL, 'valid_event_time', NULL)
    ]
    FROM transformer_snapshots
    UNION ALL
    SELECT 'grid_events', ingestion_time, [
        if(event_id IS NULL, 'valid_event_id', NULL),
        if(asset_id IS NULL, 'valid_transformer_id', NULL),
        if(event_time IS NULL, 'valid_event_time', NULL)
    ]
    FROM grid_events
)
SELECT feed, ingestion_time::DATE AS update_date, count(*) AS row_count,
    count(*) FILTER (list_count(broken) > 0) AS violating_rows,
    coalesce(list_aggr(list_sort(list_distinct(flatten(list(broken)))), 'string_agg', ','), '')
        AS broken_rules,
    if(violating_rows = 0, row_count, 0) AS committed_rows
FROM checked
GROUP BY feed, update_date
