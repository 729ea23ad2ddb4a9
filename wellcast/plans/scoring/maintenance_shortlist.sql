-- Each district's ten test pumps most likely not to work.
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
), risks AS (
    SELECT lga, id, exp(broken) / total AS p_not_working FROM scored
)
SELECT lga, row_number() OVER (PARTITION BY lga ORDER BY p_not_working DESC, id)::INT AS rank, id, p_not_working,
    count(*) OVER (PARTITION BY lga) AS district_pumps,
    sum(p_not_working) OVER (PARTITION BY lga) AS expected_broken
FROM risks
QUALIFY rank <= 10
