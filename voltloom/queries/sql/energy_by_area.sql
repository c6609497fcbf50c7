-- uses: decimal_bills
SELECT area_name, sum(kwh)::DOUBLE AS total_kwh, sum(cost)::DOUBLE AS total_cost_naira
FROM decimal_bills
GROUP BY ALL
