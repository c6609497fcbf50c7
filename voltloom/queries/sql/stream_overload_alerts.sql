-- uses: conform_transformers
WITH rated AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10]))
        AS window_start
    FROM conform_transformers
    WHERE load_kw IS NOT NULL AND capacity_kva > 0
)
SELECT transformer_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    round(sum(load_pct::DECIMAL(18, 2)) * 100 / count(*)) / 100 AS avg_load_pct,
    max(load_pct) AS peak_load_pct, count(*) AS snapshot_count
FROM rated
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM rated)
GROUP BY ALL
HAVING avg_load_pct > 100
