-- The report slices that fiscal years 2025 and 2026 need.
SELECT company, dataset,
       unnest(range(DATE '2024-10-01', DATE '2026-10-02', INTERVAL 3 MONTH))::DATE AS period_start
FROM (SELECT company, unnest(['pl', 'gl']) AS dataset FROM companies WHERE connected)
