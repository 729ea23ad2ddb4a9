-- Each pump's prediction from its latest report, beside the one from its test record.
WITH latest AS (
    SELECT * FROM pump_resurveys WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
), records AS (
    SELECT id, NULL::BIGINT AS report_id, construction_year, quantity FROM pump_test
    UNION ALL
    SELECT id, report_id, construction_year, quantity FROM latest
), margins AS (
    SELECT *,
        0.05::DOUBLE * (coalesce(
            nullif(construction_year, 0), (SELECT avg(nullif(construction_year, 0)) FROM pump_features), 1975
        ) - 1975) AS working,
        CASE WHEN quantity = 'dry' THEN 3 ELSE 0 END AS broken
    FROM records
), scored AS (
    SELECT *,
        exp(working) + exp(-2) + exp(broken) AS total,
        CASE WHEN working >= broken THEN 'functional' ELSE 'not working' END AS prediction
    FROM margins
)
SELECT id, first(prediction ORDER BY report_id NULLS LAST) AS prediction,
    first(prediction) FILTER (report_id IS NULL) AS first_prediction, max(report_id) AS report_id
FROM scored
GROUP BY id
