-- uses: conform_meters, conform_transformers
WITH meters AS (
    SELECT transformer_id, time_bucket(INTERVAL 30 SECOND, event_time) AS slot, meter_id,
        max(power_kw::DECIMAL(18, 3)) AS kw
    FROM conform_meters WHERE power_kw IS NOT NULL GROUP BY ALL
), metering AS (
    SELECT transformer_id, slot, sum(kw) AS metered FROM meters GROUP BY ALL
), supply AS (
    SELECT transformer_id, time_bucket(INTERVAL 30 SECOND, event_time) AS slot,
        max(load_kw::DECIMAL(18, 3)) AS supplied
    FROM conform_transformers WHERE load_kw IS NOT NULL GROUP BY ALL
)
SELECT transformer_id, slot::DATE AS date, count(*) AS slot_count,
    sum(supplied) / 120 AS supplied_kwh, sum(metered) / 120 AS metered_kwh,
    sum(supplied - metered) / 120 AS loss_kwh,
    if(supplied_kwh > 0, 100 * loss_kwh / supplied_kwh, NULL) AS loss_pct
FROM metering
JOIN supply USING (transformer_id, slot)
GROUP BY transformer_id, date
