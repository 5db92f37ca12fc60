SELECT f.file_id, company, dataset, period_start,
       if(p.pull_id IS NULL, 'refetch', 'restored') AS action, p.pull_id,
       CASE WHEN p.pull_id IS NOT NULL
            THEN (SELECT count(*) FROM report_leaves l WHERE l.report = p.report) END AS n_rows,
       p.fetched_at < f.fetched_at AS is_older
FROM (FROM report_files ANTI JOIN sound_reports USING (file_id)) f
LEFT JOIN newest_pulls p USING (company, dataset, period_start)
