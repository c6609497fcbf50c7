-- uses: conform_transformers
WITH moments AS (
    SELECT transformer_id, event_time, max(load_pct) AS load_pct
    FROM conform_transformers WHERE load_pct IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, (
        lag(load_pct) OVER series > 100
        AND event_time <= lag(event_time) OVER series + INTERVAL 90 SECOND
    ) IS NOT TRUE AS opens
    FROM moments
    WINDOW series AS (PARTITION BY transformer_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY transformer_id ORDER BY event_time) AS episode
    FROM marked WHERE load_pct > 100
)
SELECT transformer_id, min(event_time) AS episode_start, max(event_time) AS episode_end,
    count(*) AS moment_count, max(load_pct) AS peak_load_pct
FROM numbered
GROUP BY transformer_id, episode
