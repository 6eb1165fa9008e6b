-- Table expressions that the other files in this folder share.
WITH cells AS (SELECT DISTINCT * FROM matrix_cells WHERE v IS NOT NULL),
finite_cells AS (SELECT * FROM cells WHERE isfinite(v)),
shapes AS (SELECT matrix_id, max(i0) + 1 AS m, max(i1) + 1 AS n FROM cells GROUP BY ALL),
shaped_cells AS (SELECT *, i0 * n + i1 AS flat FROM cells JOIN shapes USING (matrix_id)),
pairs AS (
    SELECT matrix_pairs.*, a.m, a.n, b.m AS p, b.n AS q
    FROM matrix_pairs
    LEFT JOIN shapes a ON a.matrix_id = left_id
    LEFT JOIN shapes b ON b.matrix_id = right_id
),
aligned_cells AS (
    SELECT pair_id, a.i0, a.i1, a.v AS a_v, b.v AS b_v
    FROM pairs
    JOIN cells a ON a.matrix_id = left_id
    JOIN cells b ON b.matrix_id = right_id AND b.i0 = a.i0 AND b.i1 = a.i1
    WHERE m = p AND n = q
),
winning_updates AS (
    SELECT matrix_id, (u.i0 + m) % m AS i0, (u.i1 + n) % n AS i1, v, update_id
    FROM cell_updates u JOIN shapes USING (matrix_id)
    WHERE v IS NOT NULL AND u.i0 BETWEEN -m AND m - 1 AND u.i1 BETWEEN -n AND n - 1
    QUALIFY row_number() OVER (
        PARTITION BY matrix_id, (u.i0 + m) % m, (u.i1 + n) % n
        ORDER BY updated_at DESC, update_id DESC
    ) = 1
),
sound_frames AS (
    SELECT *, vertices[:-2] || vertices[:1] AS closed
    FROM (SELECT DISTINCT * FROM polygon_frames)
    WHERE len(vertices) >= 4
      AND len(vertices) = len(
          list_filter(vertices, lambda p: len(p) = 2 AND isfinite(p[1]) AND isfinite(p[2]))
      )
),
sound_images AS (
    SELECT * FROM images
    WHERE height > 0 AND width > 0 AND channels > 0
      AND len(pixels) = height::HUGEINT * width * channels
      AND len(pixels) = len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255))
),
sessions AS (SELECT DISTINCT *, coalesce(hours, 1) AS added FROM study_log),
student_hours AS (
    SELECT student_id, name, (coalesce(start_hours, 0) + coalesce(sum(added), 0))::BIGINT AS hours
    FROM students LEFT JOIN sessions USING (student_id)
    GROUP BY student_id, name, start_hours
),
forms AS (SELECT DISTINCT * FROM enrolments),
calls AS (
    SELECT DISTINCT *, CASE
        WHEN action = 'set' AND item IN ('expreso', 'capuchino', 'cortado', 'doble') THEN item
        WHEN action = 'delete' THEN 'doble'
    END AS new_order
    FROM order_log
),
replayed_calls AS (
    SELECT *, last_value(new_order IGNORE NULLS) OVER (
        PARTITION BY machine_id ORDER BY logged_at, event_id
    ) AS current_item
    FROM calls
),
checked_readings AS (
    SELECT DISTINCT reading_id, machine_id, read_at, read_at::DATE AS read_on,
           CASE unit WHEN 'C' THEN -273.15 WHEN 'F' THEN -459.67 WHEN 'K' THEN 0 END AS zero,
           CASE
               WHEN zero IS NULL THEN 'unit'
               WHEN (isfinite(val) AND val > zero) IS NOT TRUE THEN 'value'
           END AS error,
           CASE unit
               WHEN 'C' THEN val + 273.15 WHEN 'F' THEN (val - 32) * 5 / 9 + 273.15 ELSE val
           END AS kelvin
    FROM temperatures
),
lookups AS (
    SELECT list_id, step, pos,
           CASE
               WHEN pos IS NULL THEN 'TypeError'
               WHEN pos NOT BETWEEN -n AND n - 1 THEN 'IndexError'
           END AS error,
           CASE WHEN error IS NULL THEN entries[(pos + n) % n + 1] END AS entry
    FROM (
        SELECT list_id, entries, coalesce(len(entries), 0) AS n,
               generate_subscripts(positions, 1) - 1 AS step, unnest(positions) AS pos
        FROM value_lists
    )
)
