-- Fifty equal-width bins for every numeric column.
WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (
        SELECT COLUMNS([
            'amount', 'gps_height', 'longitude', 'latitude', 'num_private', 'region_code',
            'district_code', 'population', 'construction_year'
        ])::DOUBLE
        FROM pump_features
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), ranges AS (
    SELECT column_name, min(value) AS min_value, max(value) AS max_value
    FROM numbers WHERE value IS NOT NULL GROUP BY column_name
), placed AS (
    SELECT column_name, value,
        if(min_value = max_value, 0, least(floor((50 * (value - min_value)) / (max_value - min_value)), 49)) AS bin
    FROM numbers JOIN ranges USING (column_name)
    WHERE value IS NOT NULL
), bins AS (
    SELECT *, unnest(range(if(min_value = max_value, 1, 50)))::INT AS bin FROM ranges
)
SELECT column_name, bins.bin, min_value, max_value, count(value) AS n_values
FROM bins LEFT JOIN placed USING (column_name, bin)
GROUP BY ALL
