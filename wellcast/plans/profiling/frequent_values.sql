-- The ten commonest values of every column.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT COLUMNS([
            'amount', 'gps_height', 'longitude', 'latitude', 'num_private', 'region_code',
            'district_code', 'population', 'construction_year'
        ])::DOUBLE
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), texts AS (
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
), counts AS (
    SELECT column_name, NULL::VARCHAR AS value_text, value AS value_number, count(*) AS n_rows
    FROM numbers WHERE value IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT column_name, category, NULL, count(*) FROM texts WHERE category IS NOT NULL GROUP BY ALL
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value_number, value_text)::INT AS rank,
    value_text, value_number, n_rows, n_rows / (SELECT count(*) FROM pump_features) AS share
FROM counts
QUALIFY rank <= 10
