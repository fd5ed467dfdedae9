-- Count and share of each stored value per form and field.
WITH items AS (
  SELECT r.form_id, u.item ->> '$.field_name' AS field_name, u.item ->> '$.value' AS value
  FROM raw_layer r, unnest(CAST(json(r.fields_json) AS JSON[])) AS u(item)
  WHERE json_valid(r.fields_json) AND json_type(json(r.fields_json)) = 'ARRAY'
), counts AS (
  SELECT form_id, field_name, value, count(*) AS answers FROM items GROUP BY ALL
)
SELECT form_id, field_name, value, answers,
       answers / sum(answers) OVER (PARTITION BY form_id, field_name) AS share
FROM counts
