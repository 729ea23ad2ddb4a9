-- Null, distinct, repeated and unmatched ids of every input.
WITH ids AS (
    SELECT 'pump_features' AS table_name, id, id IN (SELECT id FROM pump_labels) AS is_matched FROM pump_features
    UNION ALL SELECT 'pump_labels', id, id IN (SELECT id FROM pump_features) FROM pump_labels
    UNION ALL SELECT 'pump_test', id, id IN (SELECT id FROM pump_template) FROM pump_test
    UNION ALL SELECT 'pump_template', id, id IN (SELECT id FROM pump_test) FROM pump_template
    UNION ALL SELECT 'pump_resurveys', id, id IN (SELECT id FROM pump_features UNION SELECT id FROM pump_test)
    FROM pump_resurveys
), per_id AS (
    SELECT table_name, id, is_matched, count(*) AS n FROM ids GROUP BY ALL
), inputs AS (
    SELECT unnest(['pump_features', 'pump_labels', 'pump_test', 'pump_template', 'pump_resurveys']) AS table_name
)
SELECT table_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS n_null_ids,
    count(id) AS n_distinct_ids,
    count(id) FILTER (n > 1) AS n_repeated_ids,
    count(id) FILTER (NOT is_matched) AS n_unmatched_ids,
    count(id) = coalesce(sum(n), 0) AS is_key
FROM inputs LEFT JOIN per_id USING (table_name)
GROUP BY table_name
