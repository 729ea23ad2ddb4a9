-- Every pump's indicators for the categories learned from training pumps.
WITH pumps AS (
    SELECT false AS is_test, * FROM pump_features
    UNION ALL
    SELECT true, * FROM pump_test
), texts AS (
    SELECT *
    FROM (
        SELECT is_test, id, COLUMNS([
            'date_recorded', 'funder', 'installer', 'basin', 'public_meeting', 'recorded_by',
            'scheme_management', 'permit', 'extraction_type', 'management', 'management_group',
            'payment', 'payment_type', 'water_quality', 'quantity', 'water_source', 'source_class',
            'waterpoint_type'
        ])::VARCHAR
        FROM pumps
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (is_test, id))))
), few AS (
    SELECT column_name FROM texts WHERE NOT is_test GROUP BY column_name HAVING count(DISTINCT category) <= 50
), vocabulary AS (
    SELECT column_name, category, min(id) AS first_id
    FROM texts SEMI JOIN few USING (column_name)
    WHERE NOT is_test
    GROUP BY column_name, category
), indicators AS (
    SELECT is_test, id, column_name, vocabulary.category, first_id,
        (texts.category IS NOT DISTINCT FROM vocabulary.category)::INT AS value
    FROM texts JOIN vocabulary USING (column_name)
), layout AS (
    SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE pump_features)
)
SELECT is_test, id, list(value ORDER BY place, first_id) AS indicators,
    (count(DISTINCT column_name) - sum(value))::INT AS n_unseen
FROM indicators JOIN layout USING (column_name)
GROUP BY is_test, id
