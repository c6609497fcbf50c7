-- uses: decimal_bills
WITH days AS (
    SELECT meter_id, date, sum(kwh) AS kwh, sum(cost) AS cost, sum(reading_count) AS readings
    FROM decimal_bills GROUP BY ALL
)
SELECT meter_id, date_trunc('month', date)::DATE AS month_start, sum(kwh)::DOUBLE AS total_kwh,
    sum(cost)::DOUBLE AS total_cost_naira, sum(readings)::BIGINT AS reading_count,
    count(*) AS billed_days,
    first(date ORDER BY kwh DESC, date) FILTER (kwh IS NOT NULL) AS peak_date,
    max(kwh)::DOUBLE AS peak_day_kwh
FROM days
GROUP BY ALL
