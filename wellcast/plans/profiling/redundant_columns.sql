-- How far each category column determines each other one.
WITH texts AS (
    SELECT *
    FROM (
        SELECT id, COLUMNS([
            'date_recorded', 'funder', 'installer', 'wpt_name', 'basin', 'subvillage', 'region',
            'lga', 'ward', 'recorded_by', 'scheme_management', 'scheme_name', 'extraction_type',
            'extraction_type_group', 'extraction_type_class', 'management', 'management_group',
            'payment', 'payment_type', 'water_quality', 'quality_group', 'quantity',
            'quantity_group', 'water_source', 'source_type', 'source_class', 'waterpoint_type',
            'waterpoint_type_group'
        ])::VARCHAR
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), compared AS (
    SELECT * FROM texts
    QUALIFY count(DISTINCT category) OVER (PARTITION BY column_name) BETWEEN 2 AND 50
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.category AS value_a, b.category AS value_b,
        count(*) AS n
    FROM compared AS a JOIN compared AS b ON a.id = b.id AND a.column_name <> b.column_name
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_a, column_b, value_a ORDER BY n DESC) AS place FROM pairs
)
SELECT column_a, column_b, count(*) AS n_combinations,
    coalesce(sum(n) FILTER (place > 1), 0)::BIGINT AS n_exceptions,
    max(place) = 1 AS determines,
    bool_and(value_a IS NOT DISTINCT FROM value_b) AS identical
FROM ranked
GROUP BY column_a, column_b
