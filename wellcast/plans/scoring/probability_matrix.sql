-- The location scorecard's probability of not working, one list per latitude.
WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude
    )
    FROM pump_features
), frame AS (
    SELECT min(longitude) AS west, max(longitude) AS east, max(latitude) AS north, min(latitude) AS south
    FROM cleaned
), grid AS (
    SELECT (n // 100)::INT AS i, (n % 100)::INT AS j,
        west + i * (east - west) / 99 AS longitude, north + j * (south - north) / 99 AS latitude,
        exp(0.2 * (longitude - 35)) AS working, exp(0.3 * (latitude + 6)) AS broken
    FROM (SELECT *, unnest(range(10000)) AS n FROM frame WHERE west IS NOT NULL AND north IS NOT NULL)
)
SELECT j, latitude, list(broken / (working + exp(-2) + broken) ORDER BY i) AS probabilities
FROM grid
GROUP BY j, latitude
