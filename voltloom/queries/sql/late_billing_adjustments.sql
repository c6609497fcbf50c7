-- uses: decimal_bills, conform_meters
WITH at_close AS (
    SELECT meter_id, transformer_id, event_time::DATE AS date, count(*) AS timely_count,
        round(sum(energy_kwh_interval::DECIMAL(18, 5)), 4)::DECIMAL(24, 4) AS timely_kwh
    FROM conform_meters
    WHERE ingestion_time < date_trunc('day', event_time) + INTERVAL '24 hours 15 minutes'
    GROUP BY ALL
)
SELECT meter_id, transformer_id, date, reading_count - coalesce(timely_count, 0) AS late_readings,
    coalesce(timely_kwh, 0)::DOUBLE AS kwh_at_close, coalesce(kwh, 0)::DOUBLE AS final_kwh,
    (coalesce(cost, 0) - round(coalesce(timely_kwh, 0) * price, 2))::DOUBLE AS adjustment_naira
FROM decimal_bills
LEFT JOIN at_close USING (meter_id, transformer_id, date)
WHERE late_readings > 0
