-- uses: conform_meters, conform_transformers
WITH moments AS (
    SELECT transformer_id, event_time, bool_or(is_offline) AS is_offline
    FROM conform_transformers GROUP BY ALL
), sides AS (
    SELECT r.meter_id, r.transformer_id, r.event_time, r.power_kw, earlier, later,
        epoch_us(r.event_time) - epoch_us(earlier.event_time) AS behind,
        epoch_us(later.event_time) - epoch_us(r.event_time) AS ahead
    FROM conform_meters r
    ASOF LEFT JOIN moments earlier
        ON r.transformer_id = earlier.transformer_id AND r.event_time >= earlier.event_time
    ASOF LEFT JOIN moments later
        ON r.transformer_id = later.transformer_id AND r.event_time <= later.event_time
), matched AS (
    SELECT *, CASE
        WHEN behind <= 30000000 AND behind <= coalesce(ahead, behind) THEN earlier
        WHEN ahead <= 30000000 THEN later
    END AS closest
    FROM sides
)
SELECT meter_id, transformer_id, event_time, power_kw, closest.event_time AS snapshot_time,
    closest.is_offline AS is_offline
FROM matched
