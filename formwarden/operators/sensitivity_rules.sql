-- Concrete rules from documented sensitivity classes (records stay linkable: hash direct identifiers).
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
, f AS (
  SELECT e.form_id, u.f FROM entry e, unnest(e.fields) AS u(f)
), r AS (
  SELECT form_id, f.question_id AS question_id, f.sensitivity AS sensitivity,
         CASE WHEN f.sensitivity IN ('direct_identifier', 'quasi_identifier') THEN true
              WHEN f.sensitivity = 'non_sensitive' THEN false END AS contains_phi,
         CASE WHEN f.sensitivity = 'direct_identifier' THEN 'hash'
              WHEN f.sensitivity = 'quasi_identifier' THEN
                CASE WHEN f.field_type IN ('date', 'age', 'postal') THEN 'generalize' ELSE 'redact' END
              WHEN f.sensitivity = 'non_sensitive' THEN 'none' END AS deid_method,
         coalesce(f.granularity, CASE f.field_type WHEN 'date' THEN 'month' WHEN 'age' THEN 'decade'
                                                   WHEN 'postal' THEN 'prefix_3' END) AS granularity,
         f.deid_method AS existing
  FROM f WHERE f.sensitivity IS NOT NULL
)
SELECT form_id, question_id, sensitivity, contains_phi, deid_method, granularity,
       existing IS NOT NULL AND existing IS DISTINCT FROM deid_method AS conflicts
FROM r
