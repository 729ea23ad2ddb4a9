-- Every pump's derived features and category codes, filled with training medians.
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
), dictionary AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(id)) AS code, category,
        min(id) AS first_id, count(*) AS n_rows
    FROM texts WHERE NOT is_test
    GROUP BY column_name, category
), coded AS (
    SELECT is_test, id, texts.column_name, coalesce(code, if(texts.category IS NULL, -2, -1)) AS value
    FROM texts LEFT JOIN dictionary
        ON texts.column_name = dictionary.column_name AND texts.category IS NOT DISTINCT FROM dictionary.category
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
), dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_recorded, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_recorded >= '0001'
        THEN TRY_CAST(date_recorded AS DATE)
    END AS recorded_on
    FROM cleaned
), derived AS (
    SELECT * EXCLUDE (date_recorded, recorded_on),
        longitude IS NULL AS longitude_missing,
        latitude IS NULL AS latitude_missing,
        construction_year IS NULL AS construction_year_missing,
        gps_height IS NULL AS gps_height_missing,
        population IS NULL AS population_missing,
        year(recorded_on)::INT AS year_recorded,
        month(recorded_on)::INT AS month_recorded,
        day(recorded_on)::INT AS day_recorded,
        year(recorded_on) - construction_year AS age,
        year(recorded_on) - construction_year IS NULL AS age_missing
    FROM dated
), numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT is_test, id, COLUMNS([
            'amount', 'gps_height', 'longitude', 'latitude', 'region_code', 'population',
            'construction_year', 'longitude_missing', 'latitude_missing',
            'construction_year_missing', 'gps_height_missing', 'population_missing',
            'year_recorded', 'month_recorded', 'day_recorded', 'age', 'age_missing'
        ])::DOUBLE
        FROM derived
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_test, id))))
), fills AS (
    SELECT column_name, median(value) AS fill FROM numbers WHERE NOT is_test GROUP BY column_name
), prepared AS (
    SELECT is_test, id, column_name, if(fill IS NULL, NULL, coalesce(value, fill)) AS value
    FROM numbers LEFT JOIN fills USING (column_name)
    UNION ALL
    SELECT * FROM coded
)
SELECT * FROM prepared PIVOT (first(value) FOR column_name IN (
    'amount', 'funder', 'gps_height', 'installer', 'longitude', 'latitude', 'basin',
    'region_code', 'population', 'public_meeting', 'recorded_by', 'scheme_management', 'permit',
    'construction_year', 'extraction_type', 'management', 'management_group', 'payment',
    'payment_type', 'water_quality', 'quantity', 'water_source', 'source_class',
    'waterpoint_type', 'longitude_missing', 'latitude_missing', 'construction_year_missing',
    'gps_height_missing', 'population_missing', 'year_recorded', 'month_recorded',
    'day_recorded', 'age', 'age_missing'
) GROUP BY is_test, id)
