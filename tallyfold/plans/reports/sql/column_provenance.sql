SELECT dataset, column_name, count(DISTINCT file_id) AS n_files,
       count(DISTINCT company) AS n_companies, count(DISTINCT title) AS n_titles,
       min(period_start) AS first_period, max(period_start) AS last_period,
       first(company ORDER BY period_start, company) AS first_company,
       first(file_id ORDER BY period_start, company) AS first_file_id
FROM (SELECT *, unnest(names) AS column_name, unnest(titles) AS title
      FROM report_headers WHERE file_id IS NOT NULL)
GROUP BY dataset, column_name
