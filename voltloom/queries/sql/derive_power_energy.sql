-- uses: conform_meters
WITH derived AS (
    SELECT *, round(voltage_v::DECIMAL(19, 2) * current_a::DECIMAL(19, 2)) AS watts
    FROM conform_meters
)
SELECT meter_id, event_time, watts / 1000 AS derived_power_kw,
    round(watts * 100 / 120) / 100000 AS derived_energy_kwh,
    power_kw = derived_power_kw AS power_matches,
    energy_kwh_interval = derived_energy_kwh AS energy_matches
FROM derived
