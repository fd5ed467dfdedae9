-- Per workspace: assignments, violations, violators in order and the verdict, at the report time
-- (first midnight after the latest fetch).
WITH t AS (
  SELECT date_trunc('day', max(fetched_at AT TIME ZONE 'UTC')) + INTERVAL 1 DAY AS now FROM workspace_listings
), items AS (
  SELECT w.workspace_id, u.pos,
         coalesce(u.a -> 'principal' ->> 'id', '') AS principal_id,
         coalesce(u.a -> 'principal' ->> 'displayName', '') AS display_name,
         coalesce(u.a ->> 'role', '') AS role
  FROM workspace_listings w,
       unnest(CAST(json_extract(w.body, '$.value') AS JSON[])) WITH ORDINALITY AS u(a, pos)
), per AS (
  SELECT workspace_id, count(*) AS total,
         list(display_name ORDER BY pos) FILTER (WHERE role IN ('Admin', 'Member', 'Contributor')
           AND principal_id <> '5f0c9e2a-7d41-4b8e-a3c6-0d9e8f1a2b3c' AND display_name <> 'IT-Admins') AS violators
  FROM items GROUP BY workspace_id
)
SELECT w.workspace_id, t.now AS checked_at,
       coalesce(p.total, 0) AS total_assignments,
       CAST(coalesce(len(p.violators), 0) AS BIGINT) AS violation_count,
       coalesce(p.violators, []) AS violators,
       coalesce(len(p.violators), 0) = 0 AS is_compliant
FROM workspace_listings w CROSS JOIN t LEFT JOIN per p ON p.workspace_id = w.workspace_id
