-- uses: conform_meters
SELECT meter_id, transformer_id, event_time::DATE AS date,
    round(sum(energy_kwh_interval::DECIMAL(18, 5)), 4)::DOUBLE AS total_kwh,
    round(sum(power_kw::DECIMAL(18, 3)) * 1000 / (10 * count(power_kw))) / 100 AS avg_power_kw,
    round(sum(power_factor::DECIMAL(18, 3)) * 1000 / count(power_factor)) / 1000
        AS avg_power_factor,
    count(*) AS reading_count
FROM conform_meters
GROUP BY ALL
