-- Every stored row with expired = ingested more than 84 months (seven years) before 1 December 2026.
SELECT target_table, response_id, form_id, submitted_at, respondent_email, ingested_at, fields_json,
       coalesce(CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_cast(ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END < TIMESTAMP '2026-12-01' - INTERVAL 84 MONTH, false) AS expired
FROM raw_layer
