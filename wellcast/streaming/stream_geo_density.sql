-- Pumps and class shares per cell, by each pump's latest located and judged report.
WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude) OR longitude = 0, NULL, longitude) AS longitude,
        if(isnan(latitude) OR latitude IN (0, -2e-08), NULL, latitude) AS latitude
    )
    FROM pump_resurveys
), latest AS (
    SELECT * FROM cleaned
    WHERE id IS NOT NULL AND status_group IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
), cells AS (
    SELECT floor(longitude / 0.25)::BIGINT AS cell_x, floor(latitude / 0.25)::BIGINT AS cell_y, status_group,
        count(*) AS n_pumps
    FROM latest
    GROUP BY ALL
)
SELECT *, n_pumps / sum(n_pumps) OVER (PARTITION BY cell_x, cell_y) AS share FROM cells
