-- uses: decimal_bills
SELECT month_start,
    CASE grouping(area_name, service_band)
        WHEN 0 THEN 'area_band' WHEN 1 THEN 'area' WHEN 2 THEN 'band' ELSE 'all'
    END AS level,
    area_name, service_band, sum(kwh)::DOUBLE AS total_kwh,
    sum(cost)::DOUBLE AS total_cost_naira, count(DISTINCT meter_id) AS active_meters
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM decimal_bills)
GROUP BY month_start, CUBE (area_name, service_band)
