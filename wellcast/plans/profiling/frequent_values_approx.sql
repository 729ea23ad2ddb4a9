-- The text values on at least 1% of the rows.
WITH texts AS (
    SELECT *
    FROM (
        SELECT COLUMNS([
            'date_recorded', 'funder', 'installer', 'wpt_name', 'basin', 'subvillage', 'region',
            'lga', 'ward', 'recorded_by', 'scheme_management', 'scheme_name', 'extraction_type',
            'extraction_type_group', 'extraction_type_class', 'management', 'management_group',
            'payment', 'payment_type', 'water_quality', 'quality_group', 'quantity',
            'quantity_group', 'water_source', 'source_type', 'source_class', 'waterpoint_type',
            'waterpoint_type_group'
        ])::VARCHAR
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, category AS value, count(*) AS rows_estimate, (SELECT count(*) FROM pump_features) AS table_rows
FROM texts
WHERE category IS NOT NULL
GROUP BY column_name, category
HAVING 100 * count(*) >= (SELECT count(*) FROM pump_features)
