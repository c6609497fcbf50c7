-- uses: conform_meters
SELECT transformer_id,
    time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end,
    round(sum(power_kw::DECIMAL(18, 3)), 2)::DOUBLE AS total_load_kw,
    round(sum(energy_kwh_interval::DECIMAL(18, 5)), 4)::DOUBLE AS total_energy_kwh,
    count(DISTINCT meter_id) AS active_meter_count,
    round(sum(voltage_v::DECIMAL(18, 2)) * 100 / count(voltage_v)) / 100 AS avg_voltage_v,
    round(sum(power_factor::DECIMAL(18, 3)) * 1000 / count(power_factor)) / 1000
        AS avg_power_factor
FROM conform_meters
GROUP BY ALL
