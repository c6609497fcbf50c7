-- uses: area_demand, transformer_health, outage_log, decimal_bills
WITH demand AS (
    SELECT transformer_id, window_start::DATE AS date,
        max(active_meter_count) AS peak_active_meters, min(headroom_kva) AS min_headroom_kva
    FROM area_demand GROUP BY ALL
), health AS (
    SELECT transformer_id, window_start::DATE AS date, max(peak_load_pct) AS peak_load_pct,
        sum(offline_minutes) AS offline_minutes, avg(uptime_pct) AS avg_uptime_pct
    FROM transformer_health GROUP BY ALL
), outages AS (
    SELECT transformer_id, outage_start::DATE AS date, count(*) AS outage_count
    FROM outage_log GROUP BY ALL
), bills AS (
    SELECT transformer_id, date, sum(kwh)::DOUBLE AS total_kwh,
        sum(cost)::DOUBLE AS total_cost_naira
    FROM decimal_bills GROUP BY ALL
), days AS (
    FROM demand
    FULL JOIN health USING (transformer_id, date)
    FULL JOIN outages USING (transformer_id, date)
    FULL JOIN bills USING (transformer_id, date)
)
SELECT transformer_id, date, area_name, peak_active_meters, min_headroom_kva, peak_load_pct,
    offline_minutes, avg_uptime_pct, coalesce(outage_count, 0) AS outage_count, total_kwh,
    total_cost_naira
FROM days
LEFT JOIN transformer_locations USING (transformer_id)
