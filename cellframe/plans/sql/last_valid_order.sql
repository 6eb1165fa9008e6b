SELECT event_id, machine_id, current_item, new_order IS NOT NULL AS applied FROM replayed_calls
