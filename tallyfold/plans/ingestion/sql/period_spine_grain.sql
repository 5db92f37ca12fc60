WITH grains(dataset, period_grain, length) AS (
    VALUES ('monitoring', 'day', INTERVAL 1 DAY), ('Invoice', 'month', INTERVAL 1 MONTH),
           ('pl', 'quarter', INTERVAL 3 MONTH), ('archive', 'year', INTERVAL 1 YEAR)
), periods AS (
    SELECT dataset, start::DATE AS period_start, (start + length)::DATE - 1 AS period_end,
           period_grain
    FROM (SELECT *, unnest(range(DATE '2025-01-01', DATE '2027-01-01', length)) AS start
          FROM grains)
    UNION ALL
    VALUES ('audit', DATE '2025-08-15', DATE '2025-11-14', 'custom'),
           ('audit', DATE '2025-11-15', DATE '2026-02-28', 'custom')
)
SELECT *, (year(period_start) + (month(period_start) >= 10)::INT)::INT AS fiscal_year,
       dataset || '/company=' || company || strftime(period_start, '/year=%Y/month=%m/raw.json')
           AS in_path,
       dataset || '/company=' || company || '/fiscal_year=' || fiscal_year AS out_path
FROM (SELECT unnest((SELECT list(company) FROM companies WHERE connected)) AS company, *
      FROM periods)
