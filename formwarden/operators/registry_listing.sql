-- Forms in registry order: shortened id, field count and the state of the flow named after the form.
-- Registry resolution as in registry_resolve: last entry per form, last rule per question.
WITH last AS (
  SELECT form_id, max(seq) AS seq, count(*) - 1 AS duplicates FROM registry GROUP BY form_id
), entry AS (
  SELECT r.form_id, r.seq, r.form_name, r.target_table, coalesce(r.status, 'active') AS status,
         list_transform(
           list_filter(r.fields, lambda x, i: NOT coalesce(list_bool_or(list_transform(r.fields[i + 1:],
                                   lambda y: y.question_id IS NOT DISTINCT FROM x.question_id)), false)),
           lambda f: {'question_id': f.question_id, 'field_name': f.field_name,
                 'contains_phi': coalesce(f.contains_phi, false), 'deid_method': f.deid_method,
                 'field_type': f.field_type, 'question_text': f.question_text,
                 'sensitivity': f.sensitivity, 'granularity': f.granularity}) AS fields,
         l.duplicates
  FROM registry r JOIN last l ON r.form_id = l.form_id AND r.seq = l.seq
)
, last_state AS (
  SELECT display_name, max(state) AS state FROM flows GROUP BY display_name
)
SELECT CAST(row_number() OVER (ORDER BY e.seq) AS INTEGER) AS position,
       e.form_id,
       CASE WHEN length(e.form_id) > 30 THEN substr(e.form_id, 1, 30) || '...' ELSE e.form_id END AS id_short,
       e.form_name, e.target_table, e.status,
       CAST(len(e.fields) AS INTEGER) AS fields,
       coalesce(s.state, 'Not deployed') AS flow_state
FROM entry e LEFT JOIN last_state s ON s.display_name = 'Form delivery - ' || e.form_name
