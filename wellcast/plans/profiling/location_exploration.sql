-- Coordinate statistics per class, before and after cleaning.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude
    )
    FROM labelled
), stages AS (
    SELECT stage, unnest([status_group, 'all']) AS status_group, longitude, latitude
    FROM (SELECT 'raw' AS stage, * FROM labelled UNION ALL SELECT 'clean', * FROM cleaned)
), numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT stage, status_group, COLUMNS([
            'longitude', 'latitude'
        ])::DOUBLE
        FROM stages
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (stage, status_group))))
)
SELECT stage, column_name, status_group, count(value) AS n_values, count(*) - count(value) AS n_missing,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM numbers
GROUP BY stage, column_name, status_group
