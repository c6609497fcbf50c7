-- uses: meter_window_rollup, transformer_capacity
WITH loads AS (
    SELECT *, total_load_kw::DECIMAL(28, 2) AS kw, avg_power_factor::DECIMAL(18, 3) AS pf,
        round(kw * 100000 / (if(pf > 0, pf, 1) * 1000)) AS kva_hundredths
    FROM meter_window_rollup
)
SELECT transformer_id, area_name, service_band, latitude, longitude, window_start, window_end,
    total_load_kw, kva_hundredths / 100 AS apparent_load_kva, total_energy_kwh,
    round(kva_hundredths * 100 / nullif(capacity_kva, 0)) / 100 AS load_pct,
    (capacity_kva * 100 - kva_hundredths) / 100 AS headroom_kva,
    round(capacity_kva * pf - kw, 2)::DOUBLE AS headroom_kw,
    capacity_kva, active_meter_count, avg_voltage_v, avg_power_factor
FROM loads
LEFT JOIN transformer_capacity USING (transformer_id)
LEFT JOIN transformer_locations USING (transformer_id)
