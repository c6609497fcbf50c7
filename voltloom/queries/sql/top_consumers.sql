-- uses: decimal_bills
WITH meters AS (
    SELECT area_name, meter_id, sum(kwh) AS kwh, sum(cost) AS cost
    FROM decimal_bills GROUP BY ALL
), ranked AS (
    SELECT area_name,
        row_number() OVER (PARTITION BY area_name ORDER BY kwh DESC, meter_id)::INT AS rank_no,
        meter_id, kwh::DOUBLE AS total_kwh, cost::DOUBLE AS total_cost_naira,
        100 * kwh / nullif(sum(kwh) OVER (PARTITION BY area_name), 0) AS share_pct
    FROM meters
    WHERE kwh IS NOT NULL
)
FROM ranked WHERE rank_no <= 10
