-- The faults of files and of visited nodes.
SELECT * FROM (
    SELECT report, '' AS node_path, CASE
        WHEN body IS NULL THEN 'json'
        WHEN names IS NULL THEN 'header'
        WHEN json_type(body, '$.Rows') <> 'OBJECT' AND is_filled(body -> 'Rows') THEN 'type'
        WHEN json_type(body, '$.Rows.Row') <> 'ARRAY' AND is_filled(body -> '$.Rows.Row')
            THEN 'type'
        END AS error
    FROM report_headers
    UNION ALL
    SELECT report, node_path, verdict FROM visited_nodes)
WHERE error IN ('json', 'header', 'presence', 'type', 'content', 'width', 'no_account')
