-- uses: transformer_health
WITH loads AS (
    SELECT area_name, window_start::DATE AS date, window_start, transformer_id,
        avg_load_kw::DECIMAL(18, 2) AS kw,
        sum(kw) OVER (PARTITION BY area_name, window_start) AS area_kw,
        row_number() OVER (PARTITION BY transformer_id, date ORDER BY kw DESC) = 1 AS is_own_peak
    FROM transformer_health
    WHERE avg_load_kw IS NOT NULL
)
SELECT area_name, date, max(area_kw)::DOUBLE AS coincident_peak_kw,
    first(window_start ORDER BY area_kw DESC, window_start) AS peak_window_start,
    count(DISTINCT transformer_id) AS transformer_count,
    (sum(kw) FILTER (is_own_peak))::DOUBLE AS sum_of_peaks_kw,
    if(coincident_peak_kw > 0, sum_of_peaks_kw / coincident_peak_kw, NULL) AS diversity_factor
FROM loads
GROUP BY area_name, date
