SELECT transformer_id, capacity_kva, load_kw,
    round(load_kw::DECIMAL(28, 2) * 10000 / nullif(capacity_kva, 0)) / 100 AS load_pct,
    status, status IS NOT DISTINCT FROM 'offline' AS is_offline, event_time, ingestion_time
FROM transformer_snapshots
WHERE transformer_id IS NOT NULL AND event_time IS NOT NULL
