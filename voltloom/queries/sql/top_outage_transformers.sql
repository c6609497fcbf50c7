-- uses: conform_grid_events
WITH weeks AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, transformer_id,
        count(*) AS outage_count
    FROM conform_grid_events
    WHERE is_trip
    GROUP BY ALL
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY outage_count DESC, transformer_id)::INT
        AS rank_no,
    transformer_id, area_name, outage_count
FROM weeks
LEFT JOIN transformer_locations USING (transformer_id)
QUALIFY rank_no <= 5
