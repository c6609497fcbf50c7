-- uses: conform_transformers
WITH loads AS (
    SELECT transformer_id, count(*) AS n, list(load_kw ORDER BY load_kw) AS sorted,
        avg(load_kw) AS mean_kw
    FROM conform_transformers
    WHERE load_kw IS NOT NULL AND NOT is_offline
    GROUP BY ALL
)
SELECT transformer_id, n AS snapshot_count, sorted[(10 * n + 99) // 100] AS p10_kw,
    sorted[(50 * n + 99) // 100] AS p50_kw, sorted[(90 * n + 99) // 100] AS p90_kw,
    sorted[(99 * n + 99) // 100] AS p99_kw, sorted[n] AS peak_kw,
    if(peak_kw > 0, mean_kw / peak_kw, NULL) AS load_factor
FROM loads
