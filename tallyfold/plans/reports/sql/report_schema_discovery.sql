WITH sources AS (
    SELECT dataset, unnest(names) AS column_name FROM report_headers WHERE file_id IS NOT NULL
), ranked AS (
    SELECT dataset, column_name, min(rank) AS rank
    FROM (SELECT dataset, unnest(['corp', 'acc_id', 'acc_full']) AS column_name,
                 unnest([1, 2, 3]) AS rank
          FROM report_headers WHERE file_id IS NOT NULL AND names IS NOT NULL
          UNION SELECT *, 4 FROM sources
          UNION SELECT dataset, column_name || '_id', 5 FROM sources
          WHERE column_name NOT IN ('date', 'num', '#', 'memo_description', 'amount', 'balance')
            AND NOT ends_with(column_name, '_id'))
    GROUP BY ALL
)
SELECT dataset, column_name,
       (row_number() OVER (PARTITION BY dataset ORDER BY least(rank, 4), column_name) - 1)::INT
           AS position,
       CASE rank WHEN 5 THEN 'companion' WHEN 4 THEN 'source' ELSE 'structural' END AS role
FROM ranked
