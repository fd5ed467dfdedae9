-- One entry per form: the row with the greatest seq; null status reads as active;
-- among repeated question ids the last entry is kept where it stands; null PHI flags read as false.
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
SELECT form_id, seq, form_name, target_table, status, fields,
       CAST(len(fields) AS INTEGER) AS field_count,
       coalesce(list_bool_or(list_transform(fields, lambda f: f.contains_phi)), false) AS has_phi,
       duplicates
FROM entry
