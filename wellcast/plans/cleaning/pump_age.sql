-- Each pump's age, and the number of unknown ages in its table.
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
)
SELECT is_test, id, age, count(*) FILTER (age IS NULL) OVER (PARTITION BY is_test) AS years_missing FROM derived
