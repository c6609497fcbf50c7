WITH numbered AS (
    SELECT transformer_id AS default_transformer_id,
        row_number() OVER (ORDER BY transformer_id) AS transformer_no
    FROM transformer_locations
), meters AS (
    SELECT meter_id, count(*) FILTER (transformer_id IS NULL) AS unassigned_readings,
        (SELECT max(transformer_no) FROM numbered) AS n
    FROM meter_readings WHERE meter_id IS NOT NULL GROUP BY meter_id
)
SELECT meter_id, transformer_no, default_transformer_id, unassigned_readings
FROM meters
LEFT JOIN numbered ON transformer_no = ((meter_id::HUGEINT - 1) % n + n) % n + 1
