WITH pairs AS (
    SELECT file_id, names AS now, lag(names) OVER earlier AS was,
           lag(file_id) OVER earlier AS previous_file_id
    FROM report_headers WHERE file_id IS NOT NULL AND names IS NOT NULL
    WINDOW earlier AS (PARTITION BY company, dataset ORDER BY period_start)
), changes AS (
    SELECT file_id,
           list_sort(list_distinct([n FOR n IN now IF NOT list_contains(was, n)])) AS added,
           list_sort(list_distinct([n FOR n IN was IF NOT list_contains(now, n)])) AS removed,
           len([n FOR n IN now IF list_position(now, n) <> list_position(was, n)]) > 0 AS moved
    FROM pairs WHERE was IS NOT NULL
)
SELECT file_id, array_to_string(now, '|') AS names, previous_file_id,
       array_to_string(added, '|') AS added, array_to_string(removed, '|') AS removed, moved
FROM pairs LEFT JOIN changes USING (file_id)
