-- The commonest train class and its share of both splits.
WITH labelled AS (
    SELECT * FROM pump_features JOIN pump_labels USING (id)
), sizes AS (
    SELECT status_group, count(*) - round(count(*) / 5)::BIGINT AS train, round(count(*) / 5)::BIGINT AS validation
    FROM labelled
    GROUP BY status_group
)
SELECT first(status_group ORDER BY train DESC, status_group) AS majority_class,
    coalesce(sum(train), 0)::BIGINT AS n_train,
    coalesce(sum(validation), 0)::BIGINT AS n_validation,
    max(train) / nullif(sum(train), 0) AS train_accuracy,
    first(validation ORDER BY train DESC, status_group) / nullif(sum(validation), 0) AS validation_accuracy
FROM sizes
