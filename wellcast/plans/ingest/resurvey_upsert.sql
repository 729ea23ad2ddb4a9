-- Every pump with the facts of its latest report and its latest known status.
WITH latest AS (
    SELECT * FROM pump_resurveys WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
), judged AS (
    SELECT id, status_group FROM pump_resurveys WHERE status_group IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, report_id DESC) = 1
), facts AS (
    SELECT * EXCLUDE (reported_at, status_group),
        if(id IN (SELECT id FROM pump_features), 'updated', 'inserted') AS change
    FROM latest
    UNION ALL BY NAME
    SELECT *, 'kept' AS change FROM pump_features ANTI JOIN latest USING (id)
), cleaned AS (
    SELECT * REPLACE (
        if(isnan(amount), NULL, amount) AS amount,
        if(isnan(longitude), NULL, longitude) AS longitude,
        if(isnan(latitude), NULL, latitude) AS latitude
    )
    FROM facts
)
SELECT cleaned.* EXCLUDE (report_id, change),
    coalesce(judged.status_group, pump_labels.status_group) AS status_group, report_id, change
FROM cleaned LEFT JOIN judged USING (id) LEFT JOIN pump_labels USING (id)
