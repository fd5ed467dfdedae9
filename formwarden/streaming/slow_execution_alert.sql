-- 5-minute windows (aligned to the epoch, [start, end)) whose mean duration is above 30,000 ms.
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timestamp AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE AS window_end,
       count(*) AS requests,
       avg(duration) AS avg_duration
FROM request_log
GROUP BY 1, 2
HAVING avg(duration) > 30000
