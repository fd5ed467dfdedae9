-- Access-violation log lines at warning level or above, thirty days before the report time.
WITH t AS (
  SELECT date_trunc('day', max(timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM trace_log
)
SELECT timestamp AT TIME ZONE 'UTC' AS timestamp, message, custom_dimensions
FROM trace_log, t
WHERE severity_level >= 2
  AND contains(lower(message), 'rbac violation')
  AND timestamp AT TIME ZONE 'UTC' > t.now - INTERVAL 30 DAY
  AND timestamp AT TIME ZONE 'UTC' <= t.now
ORDER BY timestamp DESC
