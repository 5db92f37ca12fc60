SELECT file_id, company, dataset, period_start, fetched_at,
       count(DISTINCT (entity, id)) AS n_documents, max(changed_at) AS last_change
FROM report_files
JOIN (SELECT company, entity, id, date_trunc('quarter', valid_date(txn_date))::DATE AS period_start,
             max(meta_data.last_updated_time) OVER (PARTITION BY company, entity, id) AS changed_at
      FROM txn_documents) USING (company, period_start)
WHERE changed_at > fetched_at
GROUP BY ALL
