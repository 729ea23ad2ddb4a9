-- The extremes of the real coordinates.
WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude
    )
    FROM pump_features
)
SELECT 'longitude' AS column_name, min(longitude) AS min_value, max(longitude) AS max_value FROM cleaned
UNION ALL
SELECT 'latitude', min(latitude), max(latitude) FROM cleaned
