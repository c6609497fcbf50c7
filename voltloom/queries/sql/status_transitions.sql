-- uses: conform_transformers
WITH moments AS (
    SELECT transformer_id, event_time, bool_or(is_offline) AS down,
        min(ingestion_time) AS ingestion_time
    FROM conform_transformers GROUP BY ALL
)
SELECT concat_ws('_', 'EVT', transformer_id, floor(epoch_us(event_time) / 1000)::BIGINT)
        AS event_id,
    'transformer' AS asset_type, transformer_id AS asset_id,
    if(down, 'breaker_trip', 'breaker_reclose') AS event_type, event_time, ingestion_time
FROM moments
QUALIFY down <> lag(down, 1, false) OVER (PARTITION BY transformer_id ORDER BY event_time)
