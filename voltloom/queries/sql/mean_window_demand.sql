-- uses: conform_meters, conform_transformers
WITH meters AS (
    SELECT transformer_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, meter_id,
        avg(power_kw) AS kw
    FROM conform_meters WHERE power_kw IS NOT NULL GROUP BY ALL
), demand AS (
    SELECT transformer_id, window_start, count(*) AS meter_count, sum(kw) AS demand_kw
    FROM meters GROUP BY ALL
), ratings AS (
    SELECT transformer_id, event_time, max(capacity_kva) AS capacity_kva
    FROM conform_transformers WHERE capacity_kva > 0 GROUP BY ALL
)
SELECT d.*, capacity_kva, 100 * demand_kw / capacity_kva AS load_pct
FROM demand d
ASOF LEFT JOIN ratings r
    ON d.transformer_id = r.transformer_id AND window_start + INTERVAL 15 MINUTE > event_time
