-- One row per stored answer, in list order, with parsed times.
SELECT r.form_id, r.target_table, r.response_id, r.respondent_email,
       CASE WHEN regexp_matches(r.submitted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(r.submitted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS submitted_at,
       CASE WHEN regexp_matches(r.ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(r.ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ingested_at,
       CAST(u.pos - 1 AS INTEGER) AS pos,
       u.item ->> '$.field_name' AS field_name,
       u.item ->> '$.value' AS value
FROM raw_layer r,
     unnest(CAST(json(r.fields_json) AS JSON[])) WITH ORDINALITY AS u(item, pos)
WHERE json_valid(r.fields_json) AND json_type(json(r.fields_json)) = 'ARRAY'
