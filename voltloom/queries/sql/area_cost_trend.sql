-- uses: decimal_bills
WITH days AS (SELECT area_name, date, sum(cost) AS cost FROM decimal_bills GROUP BY ALL)
SELECT d.area_name, d.date, d.cost::DOUBLE AS cost_naira,
    (sum(e.cost) FILTER (e.date >= date_trunc('month', d.date)))::DOUBLE AS month_to_date_naira,
    (sum(e.cost) FILTER (e.date >= d.date - 6))::DOUBLE AS trailing_7_days_naira,
    (d.cost - sum(e.cost) FILTER (e.date = d.date - 1))::DOUBLE AS change_naira
FROM days d
JOIN days e ON e.area_name IS NOT DISTINCT FROM d.area_name AND e.date <= d.date
GROUP BY d.area_name, d.date, d.cost
