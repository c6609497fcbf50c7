-- uses: area_demand
SELECT transformer_id, area_name, latitude, longitude, window_start, total_load_kw, load_pct,
    headroom_kva
FROM area_demand
QUALIFY window_start = max(window_start) OVER (PARTITION BY transformer_id)
