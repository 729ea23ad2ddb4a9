-- Test values that training never holds, per column.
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
), listed AS (
    SELECT unnest([
        'funder', 'installer', 'basin', 'public_meeting', 'recorded_by', 'scheme_management',
        'permit', 'extraction_type', 'management', 'management_group', 'payment', 'payment_type',
        'water_quality', 'quantity', 'water_source', 'source_class', 'waterpoint_type'
    ]) AS column_name
), unseen AS (
    SELECT column_name, category, count(*) AS n
    FROM texts AS candidate
    WHERE is_test AND NOT EXISTS (
        SELECT 1 FROM texts AS known
        WHERE NOT known.is_test AND known.column_name = candidate.column_name
            AND known.category IS NOT DISTINCT FROM candidate.category
    )
    GROUP BY ALL
)
SELECT column_name,
    count(category) AS n_unseen_values,
    coalesce(sum(n) FILTER (category IS NOT NULL), 0)::BIGINT AS n_unseen_rows,
    n_unseen_rows / (SELECT nullif(count(*), 0) FROM pump_test) AS unseen_share,
    coalesce(sum(n) FILTER (category IS NULL), 0)::BIGINT AS n_unseen_nulls,
    first(category ORDER BY n DESC, category) FILTER (category IS NOT NULL) AS top_unseen
FROM listed LEFT JOIN unseen USING (column_name)
GROUP BY column_name
