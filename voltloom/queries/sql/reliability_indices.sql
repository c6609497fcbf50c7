-- uses: conform_meters, outages_by_time
WITH served AS (
    SELECT transformer_id, area_name, date_trunc('month', event_time)::DATE AS month_start,
        count(DISTINCT meter_id) AS customers
    FROM conform_meters LEFT JOIN transformer_locations USING (transformer_id)
    GROUP BY ALL
), hit AS (
    SELECT s.*, count(*) FILTER (duration_minutes > 5) AS sustained,
        count(*) FILTER (duration_minutes <= 5) AS momentary,
        coalesce(sum(duration_minutes) FILTER (duration_minutes > 5), 0) AS minutes_out
    FROM served s
    LEFT JOIN outages_by_time o ON o.transformer_id = s.transformer_id
        AND date_trunc('month', outage_start)::DATE = month_start
    GROUP BY ALL
)
SELECT area_name, month_start, sum(customers)::BIGINT AS customers_served,
    sum(customers * sustained) / customers_served AS saifi,
    sum(customers * momentary) / customers_served AS maifi,
    sum(customers * minutes_out) / customers_served AS saidi_minutes,
    saidi_minutes / nullif(saifi, 0) AS caidi_minutes
FROM hit
GROUP BY area_name, month_start
