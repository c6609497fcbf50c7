-- uses: decimal_bills
SELECT date_trunc('month', date)::DATE AS month_start, sum(kwh)::DOUBLE AS total_kwh,
    sum(cost)::DOUBLE AS total_cost_naira, count(DISTINCT area_name) AS matched_names
FROM decimal_bills
WHERE starts_with(lower(ltrim(area_name, ' ')), 'velmora')
GROUP BY ALL
