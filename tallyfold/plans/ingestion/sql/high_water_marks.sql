SELECT company, source, dataset, last_success,
       max(attempt_id) FILTER (status = 'success' AND loaded_at = last_success) AS attempt_id,
       count(*) FILTER (status <> 'success' AND coalesce(started_at > last_success, true))
           AS n_failed_since
FROM (SELECT DISTINCT *, max(loaded_at) FILTER (status = 'success')
                         OVER (PARTITION BY company, source, dataset) AS last_success
      FROM load_log)
GROUP BY company, source, dataset, last_success
