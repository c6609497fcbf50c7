-- uses: conform_meters
SELECT transformer_id, ingestion_time,
    round(sum(power_kw::DECIMAL(18, 3)), 2)::DOUBLE AS load_kw, count(*) AS reading_count
FROM conform_meters
GROUP BY ALL
