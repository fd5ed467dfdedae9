-- Active forms of the resolved registry with no ingest request in the day before the report time.
WITH t AS (
  SELECT date_trunc('day', max(timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM request_log
), forms AS (
  SELECT form_id, arg_max(form_name, seq) AS form_name, coalesce(arg_max(status, seq), 'active') AS status
  FROM (SELECT form_id, form_name, seq, status FROM registry)
  GROUP BY form_id
), last AS (
  SELECT custom_dimensions['form_id'] AS form_id, max(timestamp AT TIME ZONE 'UTC') AS last_request
  FROM request_log, t
  WHERE name = 'process-response' AND timestamp AT TIME ZONE 'UTC' <= t.now
  GROUP BY 1
)
SELECT f.form_id, f.form_name, l.last_request
FROM forms f LEFT JOIN last l ON f.form_id = l.form_id, t
WHERE f.status = 'active' AND (l.last_request IS NULL OR l.last_request <= t.now - INTERVAL 24 HOUR)
