-- Size, share and rank of every class in both splits.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), sizes AS (
    SELECT status_group, count(*) - round(count(*) / 5)::BIGINT AS train, round(count(*) / 5)::BIGINT AS validation
    FROM labelled
    GROUP BY status_group
)
SELECT split, status_group, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share,
    row_number() OVER (PARTITION BY split ORDER BY n_rows DESC, status_group)::INT AS rank
FROM sizes UNPIVOT (n_rows FOR split IN (train, validation))
WHERE n_rows > 0
