-- Failures of the ingest service between two successive working requests.
WITH requests AS (
  SELECT timestamp AT TIME ZONE 'UTC' AS moment, coalesce(starts_with(result_code, '5'), false) AS failed,
         custom_dimensions['form_id'] AS form_id
  FROM request_log WHERE name = 'process-response' AND timestamp IS NOT NULL
), working AS (
  SELECT DISTINCT moment FROM requests WHERE NOT failed
), failures AS (
  SELECT f.moment, f.form_id, b.moment AS since, a.moment AS ended_at
  FROM (SELECT * FROM requests WHERE failed AND moment NOT IN (SELECT moment FROM working)) f
  ASOF LEFT JOIN working b ON f.moment >= b.moment
  ASOF LEFT JOIN working a ON f.moment <= a.moment
), outages AS (
  SELECT min(moment) AS started_at, max(moment) AS last_failure, ended_at, count(*) AS failures, count(DISTINCT form_id) AS forms
  FROM failures GROUP BY since, ended_at
)
SELECT *, epoch_us(coalesce(ended_at, last_failure)) / 6e7 - epoch_us(started_at) / 6e7 AS minutes,
       epoch_us(coalesce(ended_at, last_failure)) - epoch_us(started_at) > 240 * 60000000::BIGINT AS over_limit
FROM outages
