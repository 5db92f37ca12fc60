SELECT company, dataset, fiscal_year, period_start,
       company || '/' || year(period_start) || '_' || month(period_start) || '.json' AS path,
       (count(*) OVER (PARTITION BY company, dataset, fiscal_year))::INT AS n_missing
FROM (SELECT *, unnest([2025, 2026]) AS fiscal_year
      FROM planned_slices ANTI JOIN report_files USING (company, dataset, period_start))
WHERE period_start BETWEEN make_date(fiscal_year - 1, 10, 1) AND make_date(fiscal_year, 10, 1)
