-- Health grades of the ingest service over the day before the report time.
WITH t AS (
  SELECT date_trunc('day', max(timestamp AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM request_log
), r AS (
  SELECT CAST(count(*) AS DOUBLE) AS execution_count,
         avg(CASE WHEN success THEN 1.0 ELSE 0.0 END) * 100 AS success_rate,
         avg(duration) / 1000 AS avg_duration_s,
         CAST(count_if(success = false) AS DOUBLE) AS failed_executions
  FROM request_log, t
  WHERE timestamp AT TIME ZONE 'UTC' > t.now - INTERVAL 24 HOUR AND timestamp AT TIME ZONE 'UTC' <= t.now
), d AS (
  SELECT avg(duration) / 1000 AS write_latency_s
  FROM dependency_log, t
  WHERE name IN ('write raw', 'write curated')
    AND timestamp AT TIME ZONE 'UTC' > t.now - INTERVAL 24 HOUR AND timestamp AT TIME ZONE 'UTC' <= t.now
)
SELECT 'execution_count' AS metric, execution_count AS value,
       CASE WHEN execution_count IS NULL THEN 'unknown' WHEN execution_count > 0 THEN 'healthy' ELSE 'concern' END AS grade
FROM r
UNION ALL
SELECT 'success_rate', success_rate,
       CASE WHEN success_rate IS NULL THEN 'unknown' WHEN success_rate > 99 THEN 'healthy'
            WHEN success_rate < 95 THEN 'concern' ELSE 'watch' END FROM r
UNION ALL
SELECT 'avg_duration_s', avg_duration_s,
       CASE WHEN avg_duration_s IS NULL THEN 'unknown' WHEN avg_duration_s < 10 THEN 'healthy'
            WHEN avg_duration_s > 30 THEN 'concern' ELSE 'watch' END FROM r
UNION ALL
SELECT 'write_latency_s', write_latency_s,
       CASE WHEN write_latency_s IS NULL THEN 'unknown' WHEN write_latency_s < 5 THEN 'healthy'
            WHEN write_latency_s > 15 THEN 'concern' ELSE 'watch' END FROM d
UNION ALL
SELECT 'failed_executions', failed_executions,
       CASE WHEN failed_executions IS NULL THEN 'unknown' WHEN failed_executions = 0 THEN 'healthy' ELSE 'concern' END
FROM r
