-- Every visited node with its kind or the class of its first fault, and what it inherits.
WITH RECURSIVE walk AS (
    SELECT report, []::INT[] AS path, body AS node, 'Category' AS verdict, len(names) AS width,
           NULL::VARCHAR AS acc_id, NULL::VARCHAR AS acc_full, []::VARCHAR[] AS categories
    FROM report_headers WHERE names IS NOT NULL
    UNION ALL
    SELECT report, path, node, verdict, width,
           CASE WHEN verdict = 'Account' THEN title ->> 'id' ELSE acc_id END,
           CASE WHEN verdict = 'Account' THEN title ->> 'value' ELSE acc_full END,
           CASE WHEN verdict = 'Category' THEN categories || [title ->> 'value'] ELSE categories END
    FROM (
        SELECT *, node -> '$.Header.ColData[0]' AS title, CASE
            WHEN json_type(node) IS DISTINCT FROM 'OBJECT' THEN 'type'
            WHEN NOT json_exists(node, '$.type') OR (node ->> 'type') = '' THEN 'presence'
            WHEN (node ->> 'type') = 'Data' THEN CASE
                WHEN NOT json_exists(node, '$.ColData') THEN 'presence'
                WHEN json_type(node, '$.ColData') <> 'ARRAY' THEN 'type'
                WHEN json_array_length(node, '$.ColData') = 0 THEN 'content'
                WHEN json_array_length(node, '$.ColData') > width THEN 'width'
                WHEN list_distinct(json_type(node, '$.ColData[*]')) <> ['OBJECT'] THEN 'type'
                WHEN acc_id IS NULL THEN 'no_account'
                ELSE 'Data' END
            WHEN (node ->> 'type') IS DISTINCT FROM 'Section' THEN 'content'
            WHEN NOT is_filled(node -> 'Summary') THEN 'presence'
            WHEN json_exists(node, '$.Header') THEN CASE
                WHEN json_type(node, '$.Header') <> 'OBJECT' THEN 'type'
                WHEN NOT json_exists(node, '$.Header.ColData') THEN 'presence'
                WHEN json_type(node, '$.Header.ColData') <> 'ARRAY' THEN 'type'
                WHEN json_array_length(node, '$.Header.ColData') = 0 THEN 'content'
                WHEN json_type(node, '$.Rows') <> 'OBJECT' THEN 'type'
                WHEN NOT json_exists(node, '$.Rows.Row') THEN 'presence'
                WHEN json_type(node, '$.Rows.Row') <> 'ARRAY' THEN 'type'
                WHEN json_array_length(node, '$.Rows.Row') = 0 THEN 'content'
                WHEN json_type(node, '$.Header.ColData[0]') <> 'OBJECT' THEN 'type'
                WHEN NOT is_filled(title -> 'value') THEN 'presence'
                WHEN is_filled(title -> 'id') THEN 'Account'
                WHEN (title ->> 'value') = 'Not Specified' THEN 'Unspecified Account'
                ELSE 'Category' END
            WHEN json_array_length(node, '$.Rows.Row') > 0 THEN 'Include Data For Parent'
            WHEN NOT json_exists(node, '$.Rows') THEN 'Summary Only'
            WHEN (node -> 'Rows')::VARCHAR = '{}' OR json_type(node, '$.Rows.Row') = 'ARRAY'
                THEN 'Category End'
            WHEN json_type(node, '$.Rows') <> 'OBJECT' OR json_exists(node, '$.Rows.Row')
                THEN 'type'
            ELSE 'presence' END AS verdict
        FROM (
            SELECT report, width, acc_id, acc_full, categories, unnest(children) AS node,
                   path || [generate_subscripts(children, 1)::INT - 1] AS path
            FROM (SELECT *, node -> '$.Rows.Row[*]' AS children FROM walk
                  WHERE verdict IN ('Category', 'Account', 'Include Data For Parent'))))
)
SELECT *, array_to_string(path, '.') AS node_path FROM walk WHERE len(path) > 0
