-- Every pump's numbers, filled with the training mean.
WITH pumps AS (
    SELECT false AS is_test, * FROM pump_features
    UNION ALL
    SELECT true, * FROM pump_test
), cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude,
        nullif(construction_year, 0) AS construction_year,
        nullif(gps_height, 0) AS gps_height,
        nullif(population, 0) AS population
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
), fills AS (
    SELECT column_name, avg(value) AS fill FROM numbers WHERE NOT is_test GROUP BY column_name
), filled AS (
    SELECT is_test, id, column_name, if(fill IS NULL, NULL, coalesce(value, fill)) AS value,
        (count(*) FILTER (value IS NULL) OVER (PARTITION BY is_test, id))::INT AS n_missing
    FROM numbers LEFT JOIN fills USING (column_name)
)
SELECT * EXCLUDE (n_missing), n_missing FROM filled PIVOT (first(value) FOR column_name IN (
    'amount', 'gps_height', 'longitude', 'latitude', 'region_code', 'population',
    'construction_year'
) GROUP BY is_test, id, n_missing)
