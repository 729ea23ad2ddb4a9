-- The day of each visit, where its text names one.
WITH dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(date_recorded, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_recorded >= '0001'
        THEN TRY_CAST(date_recorded AS DATE)
    END AS recorded_on
    FROM pump_features
)
SELECT id,
    CASE WHEN coalesce(date_recorded, '') = '' THEN 'missing' WHEN recorded_on IS NULL THEN 'invalid' ELSE 'ok' END
        AS date_state,
    recorded_on,
    year(recorded_on)::INT AS year_recorded,
    month(recorded_on)::INT AS month_recorded,
    day(recorded_on)::INT AS day_recorded
FROM dated
