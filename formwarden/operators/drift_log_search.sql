-- Schema-change log lines of the seven days before the report time, newest first.
WITH t AS (
  SELECT date_trunc('day', max(timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM trace_log
)
SELECT timestamp AT TIME ZONE 'UTC' AS timestamp, coalesce(custom_dimensions['form_id'], '') AS form_id, message
FROM trace_log, t
WHERE contains(lower(message), 'schema change detected')
  AND timestamp AT TIME ZONE 'UTC' > t.now - INTERVAL 7 DAY
  AND timestamp AT TIME ZONE 'UTC' <= t.now
ORDER BY timestamp DESC
