WITH lines AS (
    SELECT *, regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS fields
    FROM flight_lines
),
sound AS (
    SELECT line.*
    FROM lines line JOIN lines head ON head.file_name = line.file_name AND head.line_no = 1
    WHERE line.line_no = 1 OR (
        line.line_text NOT IN ('', head.line_text)
        AND len(line.fields) = len(head.fields)
        AND NOT regexp_full_match(line.fields[-1], '"(?:[^"]|"")*')
    )
),
cells AS (
    SELECT file_name, line_no, position::INT AS position,
        CASE
            WHEN NOT starts_with(field, '"') THEN field
            ELSE replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
        END AS value
    FROM (
        SELECT file_name, line_no, unnest(range(len(fields))) AS position, unnest(fields) AS field
        FROM sound
    )
),
filled AS (
    SELECT file_name, cell.line_no, position,
        coalesce(nullif(head.value, ''), 'Unnamed: ' || position) AS column_name, cell.value,
        NOT (
            regexp_full_match(cell.value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(cell.value AS DOUBLE)), false)
        ) AS is_text
    FROM cells cell JOIN cells head USING (file_name, position)
    WHERE head.line_no = 1 AND cell.line_no > 1 AND cell.value NOT IN ('', 'NA', 'NaN')
)
SELECT * EXCLUDE (is_text) FROM filled
QUALIFY is_text AND avg(is_text::INT) OVER (PARTITION BY column_name) <= 0.01
