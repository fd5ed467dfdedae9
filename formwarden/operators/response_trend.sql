-- Stored rows per form per day of event time (submit time, else ingest time).
SELECT form_id,
       date_trunc('day', coalesce(
         CASE WHEN regexp_matches(submitted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(submitted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END,
         CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)) AS period_start,
       count(*) AS responses
FROM raw_layer
GROUP BY 1, 2
