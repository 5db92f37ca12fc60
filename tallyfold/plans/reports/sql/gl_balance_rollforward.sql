WITH balances AS (
    SELECT company, period_start, acc_id,
           first(balance ORDER BY path) FILTER (is_opening) AS opening,
           total(if(NOT is_opening AND value > 0, value, 0)) AS credits,
           total(if(NOT is_opening AND value < 0, value, 0)) AS debits,
           (coalesce(opening, 0) + credits + debits)::DECIMAL(28,2) AS closing
    FROM (SELECT *, record['date'] IS NOT DISTINCT FROM 'Beginning Balance' AS is_opening
          FROM report_leaves WHERE dataset = 'gl' AND file_id IS NOT NULL)
    GROUP BY company, period_start, acc_id
)
SELECT this.*, later.opening AS next_opening, (later.opening - this.closing)::DECIMAL(28,2) AS gap
FROM balances this
LEFT JOIN balances later ON later.company = this.company AND later.acc_id = this.acc_id
    AND later.period_start = this.period_start + INTERVAL 3 MONTH
