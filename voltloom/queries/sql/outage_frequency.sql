-- uses: outage_log
SELECT area_name, service_band, count(*) AS outage_count,
    avg(duration_minutes) AS avg_duration_minutes, sum(duration_minutes) AS total_downtime_minutes
FROM outage_log
GROUP BY ALL
