-- uses: decimal_bills, dim_tariffs
WITH priced AS (
    SELECT b.*, t.effective_from, t.tariff_price_per_kwh AS price_in_force,
        round(kwh * coalesce(price_in_force, 0)::DECIMAL(12, 2), 2) AS cost_then
    FROM decimal_bills b
    LEFT JOIN dim_tariffs t ON t.service_band = b.service_band AND t.effective_from <= b.date
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, transformer_id, date
        ORDER BY t.effective_from DESC, t.tariff_price_per_kwh DESC NULLS LAST
    ) = 1
)
SELECT meter_id, transformer_id, date, service_band, kwh::DOUBLE AS total_kwh, effective_from,
    price_in_force, cost_then::DOUBLE AS cost_naira, (cost - cost_then)::DOUBLE AS repricing_naira
FROM priced
