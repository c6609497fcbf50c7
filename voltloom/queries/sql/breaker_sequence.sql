-- uses: conform_grid_events
WITH switchings AS (
    SELECT transformer_id, is_trip, event_time, min(event_id) AS event_id, count(*) AS copies
    FROM conform_grid_events
    WHERE event_direction <> 'unknown'
    GROUP BY ALL
)
SELECT *, lag(is_trip) OVER series AS after_trip, lead(is_trip) OVER series AS before_trip,
    lead(event_id) OVER series AS next_id, lead(event_time) OVER series AS next_time
FROM switchings
WINDOW series AS (PARTITION BY transformer_id ORDER BY event_time, is_trip DESC)
