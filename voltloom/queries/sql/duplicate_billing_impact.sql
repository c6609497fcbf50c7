-- uses: decimal_bills, dedupe_readings
WITH kept AS (
    SELECT meter_id, transformer_id, event_time::DATE AS date, count(*) AS kept_count,
        round(sum(energy_kwh_interval::DECIMAL(18, 5)), 4)::DECIMAL(24, 4) AS kept_kwh
    FROM dedupe_readings GROUP BY ALL
)
SELECT meter_id, transformer_id, date, reading_count - coalesce(kept_count, 0) AS surplus_readings,
    coalesce(kwh, 0)::DOUBLE AS billed_kwh, coalesce(kept_kwh, 0)::DOUBLE AS deduplicated_kwh,
    (coalesce(cost, 0) - round(coalesce(kept_kwh, 0) * price, 2))::DOUBLE AS overbilled_naira
FROM decimal_bills
LEFT JOIN kept USING (meter_id, transformer_id, date)
WHERE surplus_readings > 0
