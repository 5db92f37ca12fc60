SELECT company, period_start,
       (period_start + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS period_end,
       company || '/' || year(period_start) || '_' || month(period_start) || '.json' AS path
FROM planned_slices WHERE dataset = 'pl' AND period_start <= DATE '2026-05-15'
