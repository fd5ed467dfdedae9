-- Role assignments of every workspace, missing values as ''.
SELECT w.workspace_id,
       CAST(u.pos - 1 AS INTEGER) AS pos,
       coalesce(u.a -> 'principal' ->> 'id', '') AS principal_id,
       coalesce(u.a -> 'principal' ->> 'type', '') AS principal_type,
       coalesce(u.a -> 'principal' ->> 'displayName', '') AS display_name,
       coalesce(u.a ->> 'role', '') AS role
FROM workspace_listings w,
     unnest(CAST(json_extract(w.body, '$.value') AS JSON[])) WITH ORDINALITY AS u(a, pos)
