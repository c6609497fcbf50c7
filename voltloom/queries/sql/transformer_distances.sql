WITH places AS (
    SELECT transformer_id, radians(latitude) AS north, radians(longitude) AS east
    FROM transformer_locations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND (
        transformer_id IN (SELECT transformer_id FROM transformer_snapshots)
        OR transformer_id IN (SELECT asset_id FROM grid_events)
    )
)
SELECT a.transformer_id AS here, b.transformer_id AS there,
    2 * 6371000 * asin(sqrt(least(1, abs(
        sin((b.north - a.north) / 2) ^ 2
        + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2
    )))) AS metres
FROM places a
JOIN places b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001
