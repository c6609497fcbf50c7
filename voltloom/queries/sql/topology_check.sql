-- uses: conform_meters
WITH slots AS (
    SELECT meter_id, transformer_id, time_bucket(INTERVAL 30 SECOND, event_time) AS slot,
        round(max(voltage_v) * 100) AS own
    FROM conform_meters WHERE voltage_v > 0 AND voltage_v <= 300 GROUP BY ALL
), compared AS (
    SELECT *, sum(own) OVER peers / count(*) OVER peers AS peer
    FROM slots
    WINDOW peers AS (
        PARTITION BY transformer_id, slot
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT meter_id, transformer_id, count(*) AS slot_count,
    if(count(DISTINCT own) > 1 AND count(DISTINCT peer) > 1, corr(own, peer), NULL) AS correlation,
    coalesce(correlation < 0.5, false) AS is_suspect
FROM compared
WHERE peer IS NOT NULL
GROUP BY meter_id, transformer_id
HAVING slot_count >= 30
