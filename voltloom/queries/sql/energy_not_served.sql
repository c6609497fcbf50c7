-- uses: outages_by_time, conform_transformers, latest_tariff
WITH measured AS (
    SELECT o.transformer_id, outage_start, duration_minutes, avg(load_kw) AS prior_load_kw
    FROM outages_by_time o
    LEFT JOIN (FROM conform_transformers WHERE NOT is_offline) s
        ON s.transformer_id = o.transformer_id
        AND event_time >= outage_start - INTERVAL 15 MINUTE AND event_time < outage_start
    WHERE state = 'closed'
    GROUP BY ALL
)
SELECT measured.*, prior_load_kw * duration_minutes / 60 AS unserved_kwh,
    unserved_kwh * coalesce(tariff_price_per_kwh, 0) AS lost_revenue_naira
FROM measured
LEFT JOIN transformer_locations USING (transformer_id)
LEFT JOIN latest_tariff USING (service_band)
