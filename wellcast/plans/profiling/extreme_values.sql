-- The ten smallest and ten largest values of every numeric column.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT COLUMNS([
            'amount', 'gps_height', 'longitude', 'latitude', 'num_private', 'region_code',
            'district_code', 'population', 'construction_year'
        ])::DOUBLE
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT column_name, value, count(*) AS n_rows FROM numbers WHERE value IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT *, unnest(['smallest', 'largest']) AS side FROM counts
)
SELECT column_name, side,
    row_number() OVER (PARTITION BY column_name, side ORDER BY if(side = 'smallest', value, -value))::INT AS rank,
    value, n_rows
FROM sides
QUALIFY rank <= 10
