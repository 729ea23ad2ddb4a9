-- Training and test pumps without placeholder coordinates.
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
)
SELECT * EXCLUDE (quantity_group) FROM cleaned
