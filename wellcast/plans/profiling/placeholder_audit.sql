-- Nulls, zeros and near-zero latitudes per region and column.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT region, COLUMNS([
            'longitude', 'latitude', 'construction_year', 'gps_height', 'population'
        ])::DOUBLE
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (region))))
), counts AS (
    SELECT region, column_name, count(*) AS n_rows,
        count(*) FILTER (value IS NULL) AS n_null,
        count(*) FILTER (value = 0) AS n_zero,
        count(*) FILTER (column_name = 'latitude' AND value = -2e-08) AS n_near_zero
    FROM numbers
    GROUP BY region, column_name
)
SELECT *, (n_null + n_zero + n_near_zero) / n_rows AS missing_share FROM counts
