-- Every pump's categories as the codes learned from training pumps.
WITH pumps AS (
    SELECT false AS is_test, * FROM pump_features
    UNION ALL
    SELECT true, * FROM pump_test
), texts AS (
    SELECT *
    FROM (
        SELECT is_test, id, COLUMNS([
            'funder', 'installer', 'basin', 'public_meeting', 'recorded_by', 'scheme_management',
            'permit', 'extraction_type', 'management', 'management_group', 'payment',
            'payment_type', 'water_quality', 'quantity', 'water_source', 'source_class',
            'waterpoint_type'
        ])::VARCHAR
        FROM pumps
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (is_test, id))))
), dictionary AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(id)) AS code, category,
        min(id) AS first_id, count(*) AS n_rows
    FROM texts WHERE NOT is_test
    GROUP BY column_name, category
), coded AS (
    SELECT is_test, id, texts.column_name, coalesce(code, if(texts.category IS NULL, -2, -1)) AS value
    FROM texts LEFT JOIN dictionary
        ON texts.column_name = dictionary.column_name AND texts.category IS NOT DISTINCT FROM dictionary.category
)
SELECT * FROM coded PIVOT (first(value) FOR column_name IN (
    'funder', 'installer', 'basin', 'public_meeting', 'recorded_by', 'scheme_management',
    'permit', 'extraction_type', 'management', 'management_group', 'payment', 'payment_type',
    'water_quality', 'quantity', 'water_source', 'source_class', 'waterpoint_type'
) GROUP BY is_test, id)
