-- The raw layer as it stood at the report time (first midnight after the latest ingest), repeats kept.
WITH t AS (
  SELECT date_trunc('day', max(try_cast(ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS as_of
  FROM raw_layer
)
SELECT target_table, response_id, form_id, submitted_at, respondent_email, ingested_at, fields_json
FROM raw_layer, t
WHERE regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' <= t.as_of
