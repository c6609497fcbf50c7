-- uses: outages_by_time
WITH outages AS (
    SELECT transformer_id, area_name, outage_start, outage_end
    FROM outages_by_time LEFT JOIN transformer_locations USING (transformer_id)
    WHERE outage_end > outage_start
), starts AS (
    SELECT a.transformer_id, a.area_name, a.outage_start, count(*) AS covering
    FROM outages a
    JOIN outages b ON a.area_name IS NOT DISTINCT FROM b.area_name
        AND b.outage_start <= a.outage_start AND a.outage_start < b.outage_end
    GROUP BY ALL
)
SELECT area_name, outage_start::DATE AS date, count(*) AS outages_started,
    max(covering) AS peak_concurrent,
    first(outage_start ORDER BY covering DESC, outage_start) AS peak_time
FROM starts
GROUP BY ALL
