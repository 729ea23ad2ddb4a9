-- Distinct non-null values of every non-numeric column.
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
)
SELECT column_name, count(DISTINCT category) AS n_distinct
FROM (DESCRIBE pump_features) LEFT JOIN texts USING (column_name)
WHERE column_type IN ('VARCHAR', 'BOOLEAN')
GROUP BY column_name
