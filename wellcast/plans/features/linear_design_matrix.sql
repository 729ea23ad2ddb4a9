-- Every pump's mean-filled numbers and indicators, all standardised.
WITH pumps AS (
    SELECT false AS is_test, * FROM pump_features
    UNION ALL
    SELECT true, * FROM pump_test
), cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude
    )
    FROM pumps
), numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT is_test, id, COLUMNS([
            'amount', 'gps_height', 'longitude', 'latitude', 'region_code', 'population',
            'construction_year'
        ])::DOUBLE
        FROM cleaned
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_test, id))))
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
), means AS (
    SELECT column_name, avg(value) AS fill FROM numbers WHERE NOT is_test GROUP BY column_name
), elements AS (
    SELECT *, true AS is_indicator FROM indicators
    UNION ALL
    SELECT is_test, id, column_name, NULL, 0, coalesce(value, fill), false
    FROM numbers JOIN means USING (column_name)
    WHERE fill IS NOT NULL
), learned AS (
    SELECT column_name, first_id, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM elements WHERE NOT is_test GROUP BY column_name, first_id
)
SELECT is_test, id,
    list(if(abs((value - mean) / scale) < 1e-9, 0, (value - mean) / scale) ORDER BY is_indicator, place, first_id)
        AS features
FROM elements JOIN learned USING (column_name, first_id) JOIN layout USING (column_name)
GROUP BY is_test, id
