-- Write-level roles held by anyone but the service identity and the allowed group.
WITH a AS (
  SELECT w.workspace_id,
         CAST(u.pos - 1 AS INTEGER) AS pos,
         coalesce(u.a -> 'principal' ->> 'id', '') AS principal_id,
         coalesce(u.a -> 'principal' ->> 'type', '') AS principal_type,
         coalesce(u.a -> 'principal' ->> 'displayName', '') AS display_name,
         coalesce(u.a ->> 'role', '') AS role
  FROM workspace_listings w,
       unnest(CAST(json_extract(w.body, '$.value') AS JSON[])) WITH ORDINALITY AS u(a, pos)
)
SELECT *, format('Principal ''{}'' has ''{}'' role but is not in the allowed group ''{}''',
                 display_name, role, 'IT-Admins') AS reason
FROM a
WHERE role IN ('Admin', 'Member', 'Contributor')
  AND principal_id <> '5f0c9e2a-7d41-4b8e-a3c6-0d9e8f1a2b3c'
  AND display_name <> 'IT-Admins'
