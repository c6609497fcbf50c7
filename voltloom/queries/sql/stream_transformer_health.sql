-- uses: transformer_health
FROM transformer_health
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM conform_transformers)
