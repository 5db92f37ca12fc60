SELECT entity, regexp_replace(t.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
       count(DISTINCT (page_id, position)) AS n_documents, count(DISTINCT company) AS n_companies,
       min(window_start) AS first_window,
       array_to_string(list_sort(list(DISTINCT CASE
           WHEN t.type = 'VARCHAR' THEN 'string'
           WHEN t.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
           ELSE lower(t.type) END)), ',') AS json_types
FROM page_documents, LATERAL json_tree(raw) t
WHERE t.fullkey <> '$' AND NOT ends_with(t.fullkey, ']')
GROUP BY 1, 2
