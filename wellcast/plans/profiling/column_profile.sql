-- Missing, distinct, once-only and zero counts of every column.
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
    SELECT column_name, value IS NULL AS is_missing, value = 0 AS is_zero, count(*) AS n
    FROM numbers GROUP BY column_name, value
    UNION ALL SELECT column_name, category IS NULL, false, count(*) FROM texts GROUP BY column_name, category
    UNION ALL SELECT 'id', false, id = 0, count(*) FROM pump_features GROUP BY id
), measured AS (
    SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
        coalesce(sum(n), 0)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (is_missing), 0)::BIGINT AS n_missing,
        coalesce(sum(n) FILTER (is_missing), 0) / sum(n) AS missing_share,
        count(*) FILTER (NOT is_missing) AS n_distinct,
        count(*) FILTER (NOT is_missing AND n = 1) AS n_singletons,
        if(column_type IN ('BIGINT', 'DOUBLE'), coalesce(sum(n) FILTER (is_zero), 0), NULL)::BIGINT AS n_zeros
    FROM (DESCRIBE pump_features) LEFT JOIN counts USING (column_name)
    GROUP BY column_name, column_type
)
SELECT *, n_distinct = 1 AS is_constant, n_distinct = n_rows AS is_unique,
    data_type = 'string' AND n_distinct > 50 AS is_high_cardinality
FROM measured
