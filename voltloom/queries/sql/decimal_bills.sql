-- uses: billing_summary
SELECT meter_id, transformer_id, area_name, service_band, date, reading_count,
    total_kwh::DECIMAL(24, 4) AS kwh, estimated_cost_naira::DECIMAL(24, 2) AS cost,
    coalesce(tariff_price_per_kwh, 0)::DECIMAL(12, 2) AS price
FROM billing_summary
