-- uses: conform_meters
WITH hourly AS (
    SELECT service_band, meter_id, date_trunc('hour', event_time) AS hour_start, avg(power_kw) AS kw
    FROM conform_meters LEFT JOIN transformer_locations USING (transformer_id)
    WHERE power_kw IS NOT NULL
    GROUP BY ALL
)
SELECT service_band, isodow(hour_start) >= 6 AS is_weekend, hour(hour_start)::INT AS hour_of_day,
    count(*) AS meter_hours, count(DISTINCT meter_id) AS meter_count, avg(kw) AS mean_kw,
    max(kw) AS max_kw
FROM hourly
GROUP BY ALL
