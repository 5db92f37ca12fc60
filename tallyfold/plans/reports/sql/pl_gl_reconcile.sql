WITH complete AS (
    SELECT company, period_start FROM sound_reports
    WHERE file_id IS NOT NULL AND dataset IN ('pl', 'gl')
    GROUP BY ALL HAVING count(DISTINCT dataset) = 2
), sums AS (
    SELECT company, period_start, acc_id, dataset, total(value) AS amount
    FROM report_leaves WHERE file_id IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT company, period_start, acc_id,
           max(amount) FILTER (dataset = 'pl') AS pl_amount,
           max(amount) FILTER (dataset = 'gl') AS gl_amount
    FROM sums
    SEMI JOIN complete USING (company, period_start)
    SEMI JOIN (FROM sums WHERE dataset = 'pl') USING (company, acc_id)
    GROUP BY ALL
)
SELECT *, (coalesce(pl_amount, 0) - coalesce(gl_amount, 0))::DECIMAL(28,2) AS difference,
       CASE WHEN gl_amount IS NULL THEN 'pl_only' WHEN pl_amount IS NULL THEN 'gl_only'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM sides
