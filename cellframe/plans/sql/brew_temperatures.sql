SELECT event_id, c.machine_id, current_item AS drink, reading_id, kelvin
FROM replayed_calls c
LEFT JOIN checked_readings r
       ON r.machine_id = c.machine_id AND read_at <= logged_at AND error IS NULL
WHERE action = 'work' AND current_item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY read_at DESC, reading_id DESC) = 1
