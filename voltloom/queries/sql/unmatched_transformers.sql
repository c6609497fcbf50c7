-- uses: conform_meters, conform_transformers, latest_tariff
WITH metered AS (
    SELECT transformer_id, count(DISTINCT meter_id) AS meter_count, count(*) AS reading_count,
        sum(coalesce(energy_kwh_interval, 0)::DECIMAL(18, 5))::DOUBLE AS kwh
    FROM conform_meters GROUP BY ALL
), checked AS (
    SELECT *,
        transformer_id IN (SELECT transformer_id FROM transformer_locations) AS has_location,
        transformer_id IN (SELECT transformer_id FROM conform_transformers WHERE capacity_kva > 0)
            AS has_capacity,
        transformer_id IN (
            SELECT transformer_id FROM transformer_locations JOIN latest_tariff USING (service_band)
            WHERE tariff_price_per_kwh IS NOT NULL
        ) AS has_price
    FROM metered
)
SELECT transformer_id, has_location, has_capacity, has_price, meter_count, reading_count,
    if(has_price, 0, kwh) AS unpriced_kwh
FROM checked
WHERE NOT (has_location AND has_capacity AND has_price)
