-- uses: outage_log
SELECT area_name, service_band, avg(duration_minutes) AS avg_duration_minutes,
    max(duration_minutes) AS max_duration_minutes, count(*) AS outage_count
FROM outage_log
GROUP BY ALL
