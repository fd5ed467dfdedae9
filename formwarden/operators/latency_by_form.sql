-- Ingest latency per form over the day before the report time: mean, p95 (linear), count.
WITH t AS (
  SELECT date_trunc('day', max(timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM request_log
)
SELECT coalesce(custom_dimensions['form_id'], '') AS form_id,
       avg(duration) AS avg_duration,
       quantile_cont(duration, 0.95) AS p95_duration,
       count(*) AS request_count
FROM request_log, t
WHERE name = 'process-response'
  AND timestamp AT TIME ZONE 'UTC' > t.now - INTERVAL 24 HOUR
  AND timestamp AT TIME ZONE 'UTC' <= t.now
GROUP BY 1
ORDER BY avg_duration DESC
