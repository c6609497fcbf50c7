-- uses: transformer_health
SELECT transformer_id, area_name, date_trunc('hour', window_start) AS bucket_start,
    avg(uptime_pct) AS avg_uptime_pct, count(*) AS window_count
FROM transformer_health
GROUP BY ALL
