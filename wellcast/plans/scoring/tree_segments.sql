-- The class mix in each node of the stated tree.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), routed AS (
    SELECT status_group, unnest(CASE
        WHEN quantity = 'dry' THEN ['root', 'R']
        WHEN coalesce(
            nullif(construction_year, 0), (SELECT avg(nullif(construction_year, 0)) FROM pump_features), 1975
        ) <= 1979.5 THEN ['root', 'L', 'LL']
        ELSE ['root', 'L', 'LR']
    END) AS node
    FROM labelled
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY node, status_group) AS class_rows FROM routed
)
SELECT node, depth, count(status_group) AS n_rows,
    count(status_group) / (SELECT nullif(count(*), 0) FROM labelled) AS row_share,
    avg((status_group = 'functional')::INT) AS p_functional,
    avg((status_group = 'needs repair')::INT) AS p_needs_repair,
    avg((status_group = 'not working')::INT) AS p_not_working,
    first(status_group ORDER BY class_rows DESC, status_group) AS majority_class
FROM (VALUES ('root', 0), ('L', 1), ('R', 1), ('LL', 2), ('LR', 2)) AS nodes(node, depth)
    LEFT JOIN sized USING (node)
GROUP BY node, depth
