-- Per stored form: submit-to-store delay against five minutes, request error rate against 2%.
WITH stored AS (
  SELECT form_id,
         epoch(CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(ingested_at AS TIMESTAMPTZ) END)
       - epoch(CASE WHEN regexp_matches(submitted_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(submitted_at AS TIMESTAMPTZ) END)
         AS delay
  FROM raw_layer
), s AS (
  SELECT form_id, count(delay) AS timed_rows,
         CASE WHEN count(delay) > 0 THEN count_if(delay <= 300) / count(delay) END AS on_time_share,
         CAST(trunc(max(delay)) AS BIGINT) AS max_delay_s
  FROM stored GROUP BY form_id
), r AS (
  SELECT custom_dimensions['form_id'] AS form_id, count(*) AS requests, count_if(success = false) AS failures
  FROM request_log
  WHERE name = 'process-response' AND custom_dimensions['form_id'] IS NOT NULL
  GROUP BY 1
)
SELECT s.form_id, s.timed_rows, s.on_time_share, s.max_delay_s,
       coalesce(r.requests, 0) AS requests, coalesce(r.failures, 0) AS failures,
       r.failures / r.requests AS error_rate,
       s.on_time_share = 1 AS meets_latency,
       r.failures / r.requests < 0.02 AS meets_error_rate
FROM s LEFT JOIN r ON s.form_id = r.form_id
