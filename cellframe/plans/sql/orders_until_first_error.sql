WITH steps AS (
    SELECT event_id, machine_id,
           row_number() OVER (PARTITION BY machine_id ORDER BY logged_at, event_id) - 1 AS step,
           action, item,
           CASE WHEN action = 'set' AND new_order IS NULL THEN 'ValueError' END AS error
    FROM calls
)
SELECT * FROM steps
QUALIFY step <= coalesce(min(step) FILTER (error IS NOT NULL) OVER (PARTITION BY machine_id), step)
