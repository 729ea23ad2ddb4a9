-- Class shares among each month's judged reports.
WITH reports AS (
    SELECT DISTINCT *, strftime(reported_at, '%Y-%m') AS month FROM pump_resurveys
)
SELECT month, status_group, count(*) AS n_reports,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
    row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, status_group) = 1 AS is_majority
FROM reports
WHERE status_group IS NOT NULL
GROUP BY month, status_group
