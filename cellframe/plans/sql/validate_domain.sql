SELECT event_id, item, new_order IS NOT NULL AS valid,
       CASE WHEN new_order IS NULL THEN
           'item must be one of expreso, capuchino, cortado, doble; given: '
           || coalesce(item, 'None')
       END AS error
FROM calls
WHERE action = 'set'
