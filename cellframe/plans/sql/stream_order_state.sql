SELECT machine_id,
       last(new_order ORDER BY logged_at, event_id) FILTER (new_order IS NOT NULL) AS current_item,
       last(event_id ORDER BY logged_at, event_id) FILTER (new_order IS NOT NULL) AS set_by
FROM calls
GROUP BY ALL
