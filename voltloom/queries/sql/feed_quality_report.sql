-- uses: arrivals
SELECT feed, ingestion_time::DATE AS ingestion_date, count(*) AS row_count,
    count(*) FILTER (lacks_id OR event_time IS NULL) AS missing_key_rows,
    count(*) FILTER (arrival_no > 1) AS resent_rows,
    count(*) FILTER (ingestion_time > event_time + INTERVAL 20 SECOND) AS late_rows,
    count(*) FILTER (ingestion_time > event_time + INTERVAL 15 MINUTE) AS very_late_rows,
    count(*) FILTER (ingestion_time < event_time) AS early_rows
FROM arrivals
GROUP BY ALL
