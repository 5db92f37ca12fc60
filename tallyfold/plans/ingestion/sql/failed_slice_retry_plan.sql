WITH attempts AS (
    SELECT *, bool_or(status = 'success') OVER slice AS ever_loaded,
           bool_or(status = 'success') OVER (slice ORDER BY started_at DESC, attempt_id DESC)
               AS is_mended
    FROM (SELECT DISTINCT * FROM load_log)
    WINDOW slice AS (PARTITION BY company, source, dataset, slice_start)
)
SELECT company, source, dataset, slice_start,
       unnest(last({'attempt_id': attempt_id, 'status': status, 'error': error}
                   ORDER BY started_at, attempt_id)),
       count(*) AS n_failed, min(started_at) AS failing_since, ever_loaded
FROM attempts WHERE NOT is_mended
GROUP BY company, source, dataset, slice_start, ever_loaded
