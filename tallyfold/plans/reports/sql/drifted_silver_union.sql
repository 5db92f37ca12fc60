WITH loaded AS (
    SELECT year(period_start)::INT AS load_year,
           map_concat(record, MAP {'corp': company, 'acc_id': acc_id, 'acc_full': acc_full})
               AS cells
    FROM report_leaves WHERE dataset = 'gl' AND file_id IS NOT NULL
), sources AS (
    SELECT unnest(names) AS name FROM sound_reports
    WHERE dataset = 'gl' AND file_id IS NOT NULL
      AND year(period_start) IN (SELECT load_year FROM loaded)
), all_columns AS (
    SELECT unnest(['corp', 'acc_id', 'acc_full']) AS name
    UNION SELECT name FROM sources
    UNION SELECT name || '_id' FROM sources
    WHERE name NOT IN ('date', 'num', '#', 'memo_description', 'amount', 'balance')
      AND NOT ends_with(name, '_id')
)
SELECT load_year, column_name,
       count(*) FILTER (cells[column_name] IS NULL) AS n_null,
       count(*) FILTER (cells[column_name] = '') AS n_empty,
       count(*) FILTER (cells[column_name] <> '') AS n_filled
FROM (SELECT *, unnest((SELECT list(name) FROM all_columns)) AS column_name FROM loaded)
GROUP BY load_year, column_name
