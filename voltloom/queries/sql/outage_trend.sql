-- uses: outage_log
SELECT outage_start::DATE AS date, area_name, count(*) AS outage_count,
    avg(duration_minutes) AS avg_duration_minutes
FROM outage_log
GROUP BY ALL
