WITH classes AS (
    SELECT count(*) AS n_rows, round(count(*) / 5) AS held_out
    FROM pump_features JOIN pump_labels USING (id)
    GROUP BY status_group
)
SELECT 'train' AS dataset, coalesce(sum(n_rows - held_out), 0)::BIGINT AS n_rows, 41 AS n_columns FROM classes
UNION ALL
SELECT 'validation', coalesce(sum(held_out), 0)::BIGINT, 41 FROM classes
UNION ALL
SELECT 'test', count(*), 40 FROM pump_test
