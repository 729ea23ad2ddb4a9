-- The five labelled pumps with the smallest ids.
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
SELECT row_number() OVER (ORDER BY id)::INT AS position, * EXCLUDE (
    wpt_name, num_private, subvillage, region, district_code, lga, ward, scheme_name,
    extraction_type_group, extraction_type_class, quality_group, quantity_group, source_type,
    waterpoint_type_group
)
FROM cleaned
QUALIFY position <= 5
