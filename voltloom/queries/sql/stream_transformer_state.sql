-- uses: conform_transformers
SELECT transformer_id, area_name, latitude, longitude, event_time, load_kw, capacity_kva, load_pct,
    status, is_offline
FROM conform_transformers
LEFT JOIN transformer_locations USING (transformer_id)
QUALIFY row_number() OVER (
    PARTITION BY transformer_id
    ORDER BY event_time DESC, ingestion_time DESC, load_kw DESC NULLS LAST,
        capacity_kva DESC NULLS LAST, status DESC NULLS LAST
) = 1
