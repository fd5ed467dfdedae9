-- The audit log lines per workspace: a pass line when compliant, else one warning per violation and a summary.
WITH items AS (
  SELECT w.workspace_id, u.pos,
         coalesce(u.a -> 'principal' ->> 'id', '') AS principal_id,
         coalesce(u.a -> 'principal' ->> 'type', '') AS principal_type,
         coalesce(u.a -> 'principal' ->> 'displayName', '') AS display_name,
         coalesce(u.a ->> 'role', '') AS role
  FROM workspace_listings w,
       unnest(CAST(json_extract(w.body, '$.value') AS JSON[])) WITH ORDINALITY AS u(a, pos)
), v AS (
  SELECT *, row_number() OVER (PARTITION BY workspace_id ORDER BY pos) - 1 AS k
  FROM items
  WHERE role IN ('Admin', 'Member', 'Contributor')
    AND principal_id <> '5f0c9e2a-7d41-4b8e-a3c6-0d9e8f1a2b3c' AND display_name <> 'IT-Admins'
), totals AS (
  SELECT w.workspace_id,
         (SELECT count(*) FROM items i WHERE i.workspace_id = w.workspace_id) AS total,
         (SELECT count(*) FROM v WHERE v.workspace_id = w.workspace_id) AS bad
  FROM workspace_listings w
)
SELECT workspace_id, CAST(0 AS INTEGER) AS line, 'INFO' AS level,
       format('RBAC audit PASSED for workspace {} — {} assignments, 0 violations.', workspace_id, total) AS message
FROM totals WHERE bad = 0
UNION ALL
SELECT workspace_id, CAST(k AS INTEGER), 'WARNING',
       format('RBAC VIOLATION in workspace {}: {} ({}) has role ''{}''. Principal ''{}'' has ''{}'' role but is not in the allowed group ''IT-Admins''',
              workspace_id, display_name, principal_type, role, display_name, role)
FROM v
UNION ALL
SELECT workspace_id, CAST(bad AS INTEGER), 'WARNING',
       format('RBAC audit FAILED for workspace {} — {} violation(s) out of {} assignments.', workspace_id, bad, total)
FROM totals WHERE bad > 0
