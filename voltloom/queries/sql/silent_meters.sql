-- uses: conform_meters, conform_transformers
WITH meters AS (
    SELECT meter_id, first(transformer_id ORDER BY event_time DESC, transformer_id DESC)
            AS transformer_id,
        max(event_time) AS last_reading_time
    FROM conform_meters GROUP BY ALL
), transformers AS (
    SELECT transformer_id, max(event_time) AS transformer_last_seen
    FROM (FROM conform_meters UNION ALL BY NAME FROM conform_transformers)
    GROUP BY ALL
)
SELECT *,
    (epoch_us(transformer_last_seen) - epoch_us(last_reading_time)) / 60000000 AS silent_minutes
FROM meters
JOIN transformers USING (transformer_id)
WHERE silent_minutes > 15
