WITH readings AS (
    SELECT DISTINCT *, CASE
        WHEN NOT isfinite(val) THEN NULL
        WHEN unit = 'C' AND val > -273.15 THEN val + 273.15
        WHEN unit = 'F' AND val > -459.67 THEN (val - 32) * 5 / 9 + 273.15
        WHEN unit = 'K' AND val > 0 THEN val
    END AS kelvin
    FROM temperatures
)
SELECT machine_id, read_at::DATE AS read_on,
       count(kelvin) AS accepted, count(*) - count(kelvin) AS rejected,
       sum(kelvin) AS total_kelvin, min(kelvin) AS min_kelvin, max(kelvin) AS max_kelvin
FROM readings
GROUP BY ALL
