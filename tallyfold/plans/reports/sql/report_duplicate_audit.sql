SELECT dataset, company AS corp, acc_id, count(*) AS n_sets,
       count(*) FILTER (n_files > 1) AS n_cross_file, sum(surplus)::BIGINT AS n_dropped,
       total(surplus * value) AS amount_dropped
FROM (SELECT dataset, company, acc_id, acc_full, record, value,
             count(*) - 1 AS surplus, count(DISTINCT file_id) AS n_files
      FROM report_leaves WHERE file_id IS NOT NULL GROUP BY ALL)
WHERE surplus > 0
GROUP BY ALL
