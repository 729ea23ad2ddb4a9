-- Moments and exact quartiles of every numeric column.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT COLUMNS([
            'amount', 'gps_height', 'longitude', 'latitude', 'num_private', 'region_code',
            'district_code', 'population', 'construction_year'
        ])::DOUBLE
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), listed AS (
    SELECT unnest([
        'amount', 'gps_height', 'longitude', 'latitude', 'num_private', 'region_code',
        'district_code', 'population', 'construction_year'
    ]) AS column_name
)
SELECT column_name, count(value) AS n_values,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM listed LEFT JOIN numbers USING (column_name)
GROUP BY column_name
