-- uses: decimal_bills
SELECT date, area_name, service_band, sum(kwh)::DOUBLE AS total_kwh,
    sum(cost)::DOUBLE AS total_cost_naira, count(DISTINCT meter_id) AS active_meters
FROM decimal_bills
GROUP BY ALL
