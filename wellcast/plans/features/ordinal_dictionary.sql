-- Consecutive codes for every category value, in order of the smallest id holding it.
WITH texts AS (
    SELECT *
    FROM (
        SELECT id, COLUMNS([
            'funder', 'installer', 'basin', 'public_meeting', 'recorded_by', 'scheme_management',
            'permit', 'extraction_type', 'management', 'management_group', 'payment',
            'payment_type', 'water_quality', 'quantity', 'water_source', 'source_class',
            'waterpoint_type'
        ])::VARCHAR
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), dictionary AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(id)) AS code, category,
        min(id) AS first_id, count(*) AS n_rows
    FROM texts
    GROUP BY column_name, category
)
SELECT * FROM dictionary
