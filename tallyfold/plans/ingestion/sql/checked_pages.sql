-- Every page with its problem, if it is unreadable, and else the list under its entity's name.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM entity_pages
)
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN NOT json_exists(body, '$.QueryResponse') THEN 'missing'
            WHEN json_type(body, '$.QueryResponse') <> 'OBJECT' THEN 'not_object' END AS problem,
       if(problem IS NULL, coalesce(body -> 'QueryResponse' -> entity -> '$[*]', []), []) AS listed,
       len([item FOR item IN listed IF json_type(item) = 'OBJECT']) AS n_documents
FROM parsed
