-- uses: conform_transformers, transformer_distances
WITH margins AS (
    SELECT transformer_id, (max(capacity_kva) - max(load_kw)::DECIMAL(18, 2))::DOUBLE AS margin
    FROM conform_transformers
    WHERE transformer_id IN (SELECT here FROM transformer_distances)
    GROUP BY ALL
    HAVING max(capacity_kva) > 0
), nearest AS (
    SELECT a.transformer_id,
        row_number() OVER (PARTITION BY here ORDER BY round(metres), there)::INT AS rank_no,
        there AS neighbour_id, round(metres)::BIGINT AS distance_m, b.margin AS spare_kw
    FROM margins a
    JOIN transformer_distances ON here = a.transformer_id
    JOIN margins b ON b.transformer_id = there
    WHERE a.margin < 0 AND b.margin >= -a.margin AND round(metres) <= 2000
    QUALIFY rank_no <= 3
)
SELECT transformer_id, -margin AS excess_kw, rank_no, neighbour_id, distance_m, spare_kw
FROM margins
LEFT JOIN nearest USING (transformer_id)
WHERE margin < 0
