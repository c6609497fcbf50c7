-- uses: daily_meter_energy, latest_tariff
SELECT meter_id, transformer_id, area_name, service_band, date, total_kwh, avg_power_kw,
    avg_power_factor, tariff_price_per_kwh,
    round(total_kwh::DECIMAL(24, 4) * coalesce(tariff_price_per_kwh, 0)::DECIMAL(12, 2), 2)::DOUBLE
        AS estimated_cost_naira,
    reading_count
FROM daily_meter_energy
LEFT JOIN transformer_locations USING (transformer_id)
LEFT JOIN latest_tariff USING (service_band)
