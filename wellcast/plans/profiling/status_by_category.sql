-- Class shares for every value of the columns with few values.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), texts AS (
    SELECT *
    FROM (
        SELECT status_group, COLUMNS([
            'date_recorded', 'funder', 'installer', 'basin', 'public_meeting', 'recorded_by',
            'scheme_management', 'permit', 'extraction_type', 'management', 'management_group',
            'payment', 'payment_type', 'water_quality', 'quantity', 'water_source', 'source_class',
            'waterpoint_type'
        ])::VARCHAR
        FROM labelled
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (status_group))))
), few AS (
    SELECT column_name FROM texts GROUP BY column_name HAVING count(DISTINCT category) <= 50
), mix AS (
    SELECT column_name, category, count(*) AS n_rows,
        avg((status_group = 'functional')::INT) AS p_functional,
        avg((status_group = 'needs repair')::INT) AS p_needs_repair,
        avg((status_group = 'not working')::INT) AS p_not_working
    FROM texts SEMI JOIN few USING (column_name)
    GROUP BY column_name, category
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY p_not_working DESC, category NULLS FIRST)::INT AS rank,
    * EXCLUDE (column_name)
FROM mix
