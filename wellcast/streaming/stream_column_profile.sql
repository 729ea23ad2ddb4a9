-- Numeric statistics of each month's reports, beside the training means.
WITH reports AS (
    SELECT DISTINCT *, strftime(reported_at, '%Y-%m') AS month FROM pump_resurveys
), records AS (
    SELECT * FROM reports UNION ALL BY NAME SELECT * FROM pump_features
), cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude,
        nullif(construction_year, 0) AS construction_year,
        nullif(gps_height, 0) AS gps_height,
        nullif(population, 0) AS population
    )
    FROM records
), numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT month, COLUMNS([
            'amount', 'gps_height', 'longitude', 'latitude', 'region_code', 'population',
            'construction_year'
        ])::DOUBLE
        FROM cleaned
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month))))
), training AS (
    SELECT column_name, avg(value) AS training_mean FROM numbers WHERE month IS NULL GROUP BY column_name
)
SELECT month, column_name, count(value) AS n_values, count(*) - count(value) AS n_missing,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value, training_mean
FROM numbers LEFT JOIN training USING (column_name)
WHERE month IS NOT NULL
GROUP BY month, column_name, training_mean
