-- uses: conform_meters
WITH slots AS (
    SELECT meter_id, time_bucket(INTERVAL 30 SECOND, event_time) AS slot,
        round(max(power_kw) * 1000) AS watts
    FROM conform_meters WHERE power_kw IS NOT NULL GROUP BY ALL
), neighbours AS (
    SELECT *, lead(watts) OVER series AS next_watts,
        (epoch_us(lead(slot) OVER series) - epoch_us(slot)) // 30000000 AS steps
    FROM slots
    WINDOW series AS (PARTITION BY meter_id ORDER BY slot)
), missing AS (
    SELECT *, unnest(range(1, steps)) AS step FROM neighbours WHERE steps <= 30
), estimated AS (
    SELECT *, round((watts * steps + (next_watts - watts) * step) / steps) AS estimate FROM missing
)
SELECT meter_id, slot + to_seconds(30 * step) AS slot_start, estimate / 1000 AS estimated_power_kw,
    round(estimate * 100 / 120) / 100000 AS estimated_energy_kwh
FROM estimated
