-- The scorecard's probabilities and prediction for every test pump.
WITH margins AS (
    SELECT *,
        0.05::DOUBLE * (coalesce(
            nullif(construction_year, 0), (SELECT avg(nullif(construction_year, 0)) FROM pump_features), 1975
        ) - 1975) AS working,
        CASE WHEN quantity = 'dry' THEN 3 ELSE 0 END AS broken
    FROM pump_test
), scored AS (
    SELECT *,
        exp(working) + exp(-2) + exp(broken) AS total,
        CASE WHEN working >= broken THEN 'functional' ELSE 'not working' END AS prediction
    FROM margins
)
SELECT id, exp(working) / total AS p_functional, exp(-2) / total AS p_needs_repair,
    exp(broken) / total AS p_not_working, prediction
FROM scored
