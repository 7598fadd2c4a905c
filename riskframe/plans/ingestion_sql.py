"""DuckDB SQL for the load report on the landed CSV lines."""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

LOAD_REPORT = f"""
WITH files AS (
    SELECT file_name, arg_min(line_text, line_id) AS header, string_split(header, ',') AS names
    FROM raw_lines WHERE file_name LIKE '%.csv' GROUP BY file_name
),
records AS (
    SELECT file_name, regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1) AS fields,
        regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AND len(fields) = len(names) AS ok
    FROM raw_lines JOIN files USING (file_name) WHERE line_text NOT IN ('', header)
),
slots AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
    FROM files
),
texts AS (
    SELECT file_name, column_name, position, ok, CASE WHEN ok THEN fields[position] END AS field,
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS text
    FROM slots LEFT JOIN records USING (file_name)
)
SELECT file_name[:-5] AS table_name, column_name, position,
    CASE WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL)
            FILTER (text IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
            THEN 'double'
        WHEN bool_and(lower(text) IN ('y', 'n', 'true', 'false')) THEN 'boolean'
        ELSE 'string' END AS data_type,
    count(*) FILTER (ok) AS row_count,
    count(*) FILTER (NOT ok) AS rejected_lines,
    count(*) FILTER (ok AND text IS NULL) AS null_count,
    CASE data_type WHEN 'string' THEN sum(length(text))
        WHEN 'boolean' THEN sum((lower(text) IN ('y', 'true'))::INT)
        ELSE sum(try_cast(text AS DOUBLE)) END AS value_sum
FROM texts GROUP BY file_name, column_name, position
"""
