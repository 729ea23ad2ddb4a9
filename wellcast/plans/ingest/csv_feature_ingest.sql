-- The accepted pump lines of a delivery, typed.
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
), readings AS (
    SELECT *,
        list_transform(f, lambda t: CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS whole,
        list_transform(f, lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN TRY_CAST(t AS DOUBLE)
        END) AS number,
        list_transform(f, lambda t: CASE lower(t) WHEN 'true' THEN true WHEN 'false' THEN false END) AS flag
    FROM split
), checked AS (
    SELECT line_id, file_kind, file_name, line_no, line_text,
        CASE
            WHEN len(f) IS DISTINCT FROM if(file_kind IN ('features', 'test'), 40, 2) THEN 'shape'
            WHEN list_bool_or(
                [f[p] IS NOT NULL AND whole[p] IS NULL FOR p IN [1, 5, 10, 14, 15, 18, 24]]
                || if(len(f) = 2, [], [f[p] IS NOT NULL AND number[p] IS NULL FOR p IN [2, 7, 8]])
                || [f[p] IS NOT NULL AND flag[p] IS NULL FOR p IN [19, 23]]
            ) THEN 'type'
            WHEN f[1] IS NULL THEN 'id'
            WHEN file_kind = 'labels' AND coalesce(f[2], '') NOT IN ('functional', 'needs repair', 'not working')
            THEN 'label'
        END AS reason,
        whole[1] AS id, number[2] AS amount, f[3] AS date_recorded, f[4] AS funder,
        whole[5] AS gps_height, f[6] AS installer, number[7] AS longitude, number[8] AS latitude,
        f[9] AS wpt_name, whole[10] AS num_private, f[11] AS basin, f[12] AS subvillage,
        f[13] AS region, whole[14] AS region_code, whole[15] AS district_code, f[16] AS lga,
        f[17] AS ward, whole[18] AS population, flag[19] AS public_meeting, f[20] AS recorded_by,
        f[21] AS scheme_management, f[22] AS scheme_name, flag[23] AS permit,
        whole[24] AS construction_year, f[25] AS extraction_type, f[26] AS extraction_type_group,
        f[27] AS extraction_type_class, f[28] AS management, f[29] AS management_group,
        f[30] AS payment, f[31] AS payment_type, f[32] AS water_quality, f[33] AS quality_group,
        f[34] AS quantity, f[35] AS quantity_group, f[36] AS water_source, f[37] AS source_type,
        f[38] AS source_class, f[39] AS waterpoint_type, f[40] AS waterpoint_type_group,
        f[2] AS status_group
    FROM readings
)
SELECT * EXCLUDE (file_name, line_no, line_text, reason, status_group)
FROM checked
WHERE file_kind IN ('features', 'test') AND reason IS NULL
