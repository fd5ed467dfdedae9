-- Failures per form over the seven days before the report time, most failures first.
WITH t AS (
  SELECT date_trunc('day', max(timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM request_log
)
SELECT coalesce(custom_dimensions['form_id'], '') AS form_id,
       count(*) AS failure_count,
       max(timestamp AT TIME ZONE 'UTC') AS last_failure
FROM request_log, t
WHERE success = false
  AND timestamp AT TIME ZONE 'UTC' > t.now - INTERVAL 7 DAY
  AND timestamp AT TIME ZONE 'UTC' <= t.now
GROUP BY 1
ORDER BY failure_count DESC
