-- uses: conform_transformers
SELECT transformer_id, area_name, service_band,
    time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end,
    round(sum(load_pct::DECIMAL(18, 2)) * 100 / count(load_pct)) / 100 AS avg_load_pct,
    max(load_pct) AS peak_load_pct,
    round(sum(load_kw::DECIMAL(18, 2)) * 100 / count(load_kw)) / 100 AS avg_load_kw,
    max(load_kw) AS peak_load_kw,
    sum(is_offline::INT) / 2 AS offline_minutes,
    round(10000 * (30 - sum(is_offline::INT)) / 30) / 100 AS uptime_pct,
    count(*) AS snapshot_count
FROM conform_transformers
LEFT JOIN transformer_locations USING (transformer_id)
GROUP BY ALL
