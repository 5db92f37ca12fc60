SELECT file_id, node_path, acc_id, value AS amount, balance,
       (lag(balance) OVER (PARTITION BY file_id, acc_id ORDER BY path))::DECIMAL(27,2) + value
           AS expected,
       (balance - expected)::DECIMAL(28,2) AS difference
FROM report_leaves WHERE dataset = 'gl' AND file_id IS NOT NULL
QUALIFY difference <> 0
