-- uses: conform_meters
SELECT meter_id, date_trunc('month', event_time)::DATE AS month_start, count(*) AS reading_count,
    sum(energy_kwh_interval) AS active_kwh,
    sum(energy_kwh_interval * sqrt(1 - power_factor ^ 2) / power_factor) AS reactive_kvarh,
    active_kwh / sqrt(active_kwh ^ 2 + reactive_kvarh ^ 2) AS effective_power_factor
FROM conform_meters
WHERE energy_kwh_interval > 0 AND power_factor > 0 AND power_factor <= 1
GROUP BY meter_id, month_start
