-- uses: arrivals
SELECT feed, ingestion_time, count(*) AS row_count, min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM arrivals
GROUP BY ALL
