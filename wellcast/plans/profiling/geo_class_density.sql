-- Pumps and class shares per quarter-degree cell.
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
), cells AS (
    SELECT floor(longitude / 0.25)::BIGINT AS cell_x, floor(latitude / 0.25)::BIGINT AS cell_y, status_group,
        count(*) AS n_pumps
    FROM located
    GROUP BY ALL
)
SELECT *, (sum(n_pumps) OVER cell)::BIGINT AS cell_pumps, n_pumps / sum(n_pumps) OVER cell AS share
FROM cells
WINDOW cell AS (PARTITION BY cell_x, cell_y)
