-- uses: billing_summary
SELECT meter_id, transformer_id, date, reading_count, total_kwh, tariff_price_per_kwh,
    estimated_cost_naira
FROM billing_summary
