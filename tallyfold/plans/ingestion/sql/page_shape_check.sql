SELECT page_id, -1 AS position,
       if(problem IN ('bad_status', 'invalid_json'), '', 'QueryResponse') AS path, problem
FROM checked_pages WHERE problem IS NOT NULL
UNION ALL
SELECT page_id, position, path, 'missing'
FROM (SELECT *, unnest(['Id', 'TxnDate', 'Line', 'MetaData', 'MetaData.CreateTime',
                        'MetaData.LastUpdatedTime']) AS path FROM page_documents)
WHERE NOT json_exists(raw, '$.' || path)
  AND (path NOT LIKE 'MetaData.%' OR json_type(raw, '$.MetaData') = 'OBJECT')
UNION ALL
SELECT page_id, position, 'MetaData', 'not_object'
FROM page_documents WHERE json_type(raw, '$.MetaData') <> 'OBJECT'
