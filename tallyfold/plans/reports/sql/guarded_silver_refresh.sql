WITH landed AS (
    SELECT h.report, company, dataset, period_start, h.report IN (SELECT report FROM sound_reports)
               AS sound
    FROM report_headers h SEMI JOIN planned_slices USING (company, dataset, period_start)
    WHERE file_id IS NOT NULL OR names IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, dataset, period_start
                               ORDER BY fetched_at DESC, pull_id DESC NULLS LAST) = 1
), verdicts AS (
    SELECT dataset, company AS corp, fiscal_year,
           if(count(*) FILTER (sound) = 5, 'replaced', 'held') AS status,
           (count(*) FILTER (sound IS NULL))::INT AS n_missing,
           (count(*) FILTER (NOT sound))::INT AS n_unsound
    FROM (SELECT *, unnest([2025, 2026]) AS fiscal_year FROM planned_slices)
    LEFT JOIN landed USING (company, dataset, period_start)
    WHERE period_start BETWEEN make_date(fiscal_year - 1, 10, 1) AND make_date(fiscal_year, 10, 1)
    GROUP BY dataset, company, fiscal_year
), either_state AS (
    SELECT dataset, corp, fiscal_year, 'held' AS status, acc_id, acc_full, record, value
    FROM silver_rows
    UNION
    SELECT dataset, company, fiscal_year_of(day), 'replaced', acc_id, acc_full, record, value
    FROM report_leaves SEMI JOIN landed USING (report)
)
SELECT verdicts.*, count(record) AS n_rows, total(value) AS amount
FROM verdicts LEFT JOIN either_state USING (dataset, corp, fiscal_year, status)
GROUP BY ALL
