-- Live questions per fetched form in list order; one row per failed fetch.
SELECT l.form_id,
       CAST(u.pos - 1 AS INTEGER) AS pos,
       u.q ->> 'id' AS id,
       coalesce(u.q ->> 'title', '') AS title,
       coalesce(u.q ->> 'type', '') AS type,
       'ok' AS fetch_class
FROM form_listings l,
     unnest(CAST(json_extract(l.body, '$.value') AS JSON[])) WITH ORDINALITY AS u(q, pos)
WHERE l.fetch_status = 200 AND (u.q ->> 'id') IS NOT NULL
UNION ALL
SELECT form_id, NULL, NULL, NULL, NULL,
       CASE fetch_status WHEN 404 THEN 'not_found' WHEN 403 THEN 'denied' ELSE 'error' END
FROM form_listings
WHERE fetch_status <> 200
