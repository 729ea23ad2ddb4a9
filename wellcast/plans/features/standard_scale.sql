-- Every pump's numbers, centred and scaled by training statistics.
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
), learned AS (
    SELECT column_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM numbers WHERE NOT is_test GROUP BY column_name
), scaled AS (
    SELECT is_test, id, column_name, if(abs((value - mean) / scale) < 1e-9, 0, (value - mean) / scale) AS value
    FROM numbers LEFT JOIN learned USING (column_name)
)
SELECT * FROM scaled PIVOT (first(value) FOR column_name IN (
    'amount', 'gps_height', 'longitude', 'latitude', 'region_code', 'population',
    'construction_year'
) GROUP BY is_test, id)
