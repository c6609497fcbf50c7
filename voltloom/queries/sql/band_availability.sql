-- uses: conform_transformers
WITH slots AS (
    SELECT transformer_id, time_bucket(INTERVAL 30 SECOND, event_time) AS slot,
        max(is_offline::INT) AS down
    FROM conform_transformers GROUP BY ALL
), days AS (
    SELECT transformer_id, slot::DATE AS date, count(*) AS observed, sum(down) AS down
    FROM slots GROUP BY ALL
)
SELECT service_band, date, count(*) AS transformer_count, sum(observed) / 120 AS observed_hours,
    sum(down) / 120 AS offline_hours, 100 * (1 - sum(down) / sum(observed)) AS availability_pct,
    min(100 * (1 - down / observed)) AS worst_availability_pct
FROM days
LEFT JOIN transformer_locations USING (transformer_id)
GROUP BY ALL
