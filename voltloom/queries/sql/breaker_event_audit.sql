-- uses: breaker_sequence, outages_by_time, pair_outages
WITH sequences AS (
    SELECT transformer_id, count(*) FILTER (is_trip) AS trips,
        count(*) FILTER (NOT is_trip) AS recloses, sum(copies - 1)::BIGINT AS repeats,
        count(*) FILTER (is_trip AND before_trip) AS unended,
        count(*) FILTER (NOT is_trip AND after_trip IS NOT TRUE) AS unstarted
    FROM breaker_sequence GROUP BY ALL
), mispaired AS (
    SELECT transformer_id, count(*) AS wrong
    FROM pair_outages by_rank
    JOIN outages_by_time by_time USING (transformer_id, outage_start)
    WHERE by_rank.outage_end IS DISTINCT FROM by_time.outage_end
    GROUP BY ALL
), assets AS (
    SELECT transformer_id, count(*) FILTER (event_direction = 'unknown') AS other_rows
    FROM conform_grid_events GROUP BY ALL
)
SELECT transformer_id, coalesce(trips, 0) AS trip_count, coalesce(recloses, 0) AS reclose_count,
    coalesce(repeats, 0) AS repeated_rows, other_rows, coalesce(unended, 0) AS lost_recloses,
    coalesce(unstarted, 0) AS lost_trips, coalesce(wrong, 0) AS mispaired_outages
FROM assets
LEFT JOIN sequences USING (transformer_id)
LEFT JOIN mispaired USING (transformer_id)
