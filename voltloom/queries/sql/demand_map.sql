-- uses: area_demand
SELECT transformer_id, area_name, latitude, longitude,
    avg(total_load_kw) AS avg_total_load_kw, avg(load_pct) AS avg_load_pct
FROM area_demand
GROUP BY ALL
