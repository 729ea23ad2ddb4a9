-- How many values of each CSV column spell each type, and the narrowest type that fits all.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN list_transform(
        list_transform(
            regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",][^,]*|),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        ),
        lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') THEN f END
    ) END AS f
    FROM pump_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), headers AS (
    SELECT DISTINCT file_kind, string_split(line_text, ',') AS header FROM pump_csv_lines WHERE line_no = 1
), cells AS (
    SELECT file_kind, unnest(f) AS t, generate_subscripts(f, 1) AS position
    FROM split JOIN headers USING (file_kind)
    WHERE len(f) = len(header)
), listed AS (
    SELECT file_kind, unnest(header) AS column_name, generate_subscripts(header, 1) AS position FROM headers
), counted AS (
    SELECT file_kind, column_name, position::INT AS position,
        count(cells.position) - count(t) AS n_null,
        count(t) AS n_values,
        count(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS n_integer,
        count(CASE
            WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN TRY_CAST(t AS DOUBLE)
        END) AS n_number,
        count(CASE lower(t) WHEN 'true' THEN true WHEN 'false' THEN false END) AS n_boolean
    FROM listed LEFT JOIN cells USING (file_kind, position)
    GROUP BY ALL
)
SELECT *, CASE n_values
    WHEN 0 THEN 'double' WHEN n_integer THEN 'bigint' WHEN n_number THEN 'double' WHEN n_boolean THEN 'boolean'
    ELSE 'string'
END AS inferred_type
FROM counted
