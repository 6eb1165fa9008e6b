SELECT reading_id, machine_id, read_on, CASE WHEN error IS NULL THEN kelvin END AS kelvin, error
FROM checked_readings
WINDOW delivery AS (PARTITION BY machine_id, read_on)
QUALIFY count(error) OVER delivery = 0
     OR row_number() OVER (delivery ORDER BY error IS NULL, read_at, reading_id) = 1
