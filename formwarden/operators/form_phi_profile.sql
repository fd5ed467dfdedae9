-- Per form: PHI flag and count, PHI fields lacking a method, unknown methods, gates.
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
SELECT form_id, status,
       coalesce(list_bool_or(list_transform(fields, lambda f: f.contains_phi)), false) AS has_phi,
       CAST(len(list_filter(fields, lambda f: f.contains_phi)) AS INTEGER) AS phi_fields,
       list_transform(list_filter(fields, lambda f: f.contains_phi AND coalesce(f.deid_method, '') = ''),
                      lambda f: f.field_name) AS unconfigured,
       list_transform(list_filter(fields, lambda f: f.contains_phi AND f.deid_method NOT IN ('hash', 'redact', 'generalize')
                                  AND f.deid_method <> ''), lambda f: f.field_name) AS unknown_methods,
       coalesce(list_bool_or(list_transform(fields, lambda f: f.contains_phi)), false) AS curated,
       status <> 'inactive'
         AND len(list_filter(fields, lambda f: f.contains_phi AND coalesce(f.deid_method, '') = '')) = 0 AS activatable
FROM entry
