-- Pumps that have a label, with that label.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude), NULL, longitude) AS longitude,
        if(isnan(latitude), NULL, latitude) AS latitude
    )
    FROM labelled
)
SELECT * FROM cleaned
