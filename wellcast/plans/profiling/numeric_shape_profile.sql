-- Tails, robust spread, skewness and kurtosis of every numeric column.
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
), centred AS (
    SELECT *, value - avg(value) OVER per_column AS d, abs(value - median(value) OVER per_column) AS distance
    FROM listed LEFT JOIN numbers USING (column_name)
    WINDOW per_column AS (PARTITION BY column_name)
), measured AS (
    SELECT column_name, count(value) AS n, min(value) < max(value) AS varies,
        quantile_cont(value, [0.05, 0.25, 0.75, 0.95]) AS q, median(distance) AS mad,
        avg(d ** 2) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4
    FROM centred
    GROUP BY column_name
)
SELECT column_name, n AS n_values, q[1] AS p05, q[4] AS p95, q[3] - q[2] AS iqr, mad,
    CASE WHEN varies AND n >= 3 THEN sqrt(n * (n - 1)) / (n - 2) * m3 / m2 ** 1.5 END AS skewness,
    CASE WHEN varies AND n >= 4 THEN (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * m4 / m2 ** 2 - 3 * (n - 1)) END
        AS kurtosis
FROM measured
