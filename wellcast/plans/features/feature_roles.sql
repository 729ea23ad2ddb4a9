-- Each column's role and position among the linear model's features.
WITH texts AS (
    SELECT *
    FROM (
        SELECT COLUMNS([
            'date_recorded', 'funder', 'installer', 'wpt_name', 'basin', 'subvillage', 'region',
            'lga', 'ward', 'public_meeting', 'recorded_by', 'scheme_management', 'scheme_name',
            'permit', 'extraction_type', 'extraction_type_group', 'extraction_type_class',
            'management', 'management_group', 'payment', 'payment_type', 'water_quality',
            'quality_group', 'quantity', 'quantity_group', 'water_source', 'source_type',
            'source_class', 'waterpoint_type', 'waterpoint_type_group'
        ])::VARCHAR
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(*)))
), layout AS (
    SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE pump_features)
), counted AS (
    SELECT column_name, place, column_type IN ('BIGINT', 'DOUBLE') AS is_numeric, count(DISTINCT category) AS n
    FROM layout LEFT JOIN texts USING (column_name)
    WHERE column_name <> 'id'
    GROUP BY ALL
), roles AS (
    SELECT *, CASE
        WHEN column_name IN (
            'wpt_name', 'num_private', 'subvillage', 'region', 'district_code', 'lga', 'ward',
            'scheme_name', 'extraction_type_group', 'extraction_type_class', 'quality_group',
            'quantity_group', 'source_type', 'waterpoint_type_group'
        ) THEN 'unused'
        WHEN is_numeric THEN 'numeric'
        WHEN n <= 50 THEN 'category'
        ELSE 'high_cardinality'
    END AS role
    FROM counted
)
SELECT column_name, is_numeric, if(is_numeric, NULL, n) AS n_distinct, role,
    CASE WHEN role IN ('numeric', 'category')
        THEN row_number() OVER (ORDER BY role = 'numeric' DESC, role = 'category' DESC, place)::INT
    END AS feature_position
FROM roles
