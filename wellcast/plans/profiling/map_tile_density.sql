-- Class counts and mean position per Web Mercator tile at zooms 0 to 12.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude
    )
    FROM labelled
), located AS (
    SELECT * FROM cleaned WHERE longitude IS NOT NULL AND latitude IS NOT NULL
), zoomed AS (
    SELECT *, unnest(range(13))::INT AS zoom FROM located WHERE abs(longitude) < 180 AND abs(latitude) <= 85
)
SELECT zoom,
    floor((longitude + 180) / 360 * 2 ** zoom)::INT AS tile_x,
    floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
    count(*) FILTER (status_group = 'functional') AS n_functional,
    count(*) FILTER (status_group = 'needs repair') AS n_needs_repair,
    count(*) FILTER (status_group = 'not working') AS n_not_working,
    avg(longitude) AS mean_longitude,
    avg(latitude) AS mean_latitude
FROM zoomed
GROUP BY ALL
