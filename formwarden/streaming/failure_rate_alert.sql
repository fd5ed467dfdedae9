-- 15-minute windows (aligned to the epoch, [start, end)) in which more than 5% of requests failed.
SELECT time_bucket(INTERVAL 15 MINUTE, timestamp AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 15 MINUTE, timestamp AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') + INTERVAL 15 MINUTE AS window_end,
       count(*) AS requests,
       count_if(success = false) AS failures,
       count_if(success = false) / count(*) AS failure_rate
FROM request_log
GROUP BY 1, 2
HAVING count_if(success = false) / count(*) > 0.05
