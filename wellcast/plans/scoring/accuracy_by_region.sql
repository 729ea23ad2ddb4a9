-- The scorecard's accuracy, the baseline and missed breakdowns per region.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), margins AS (
    SELECT *,
        0.05::DOUBLE * (coalesce(
            nullif(construction_year, 0), (SELECT avg(nullif(construction_year, 0)) FROM pump_features), 1975
        ) - 1975) AS working,
        CASE WHEN quantity = 'dry' THEN 3 ELSE 0 END AS broken
    FROM labelled
), scored AS (
    SELECT *,
        exp(working) + exp(-2) + exp(broken) AS total,
        CASE WHEN working >= broken THEN 'functional' ELSE 'not working' END AS prediction
    FROM margins
), commonest AS (
    SELECT status_group FROM labelled GROUP BY status_group ORDER BY count(*) DESC, status_group LIMIT 1
)
SELECT region, count(*) AS n_rows,
    avg((prediction = status_group)::INT) AS accuracy,
    avg((status_group = (SELECT * FROM commonest))::INT) AS baseline,
    count(*) FILTER (status_group = 'not working' AND prediction = 'functional') AS n_missed
FROM scored
GROUP BY region
