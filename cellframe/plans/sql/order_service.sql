SELECT event_id, machine_id, current_item, coalesce(
    '☕☕ Preparando un café ' || current_item || ' ☕☕', 'No tengo pedidos pendientes... 😴😴😴'
) AS message
FROM replayed_calls
WHERE action = 'work'
