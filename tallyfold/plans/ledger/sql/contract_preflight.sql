SELECT 'multiple_groups' AS problem, kind, member AS subject, count(DISTINCT group_name) AS n
FROM contract_members WHERE member IS NOT NULL GROUP BY ALL HAVING n > 1
UNION ALL
SELECT 'no_workspace', 'workspace', company, 0
FROM companies ANTI JOIN contract_members ON kind = 'workspace' AND member = company
UNION ALL
SELECT 'unknown_company', 'company', corp, count(DISTINCT line_id)
FROM ledger_lines ANTI JOIN companies ON company = corp GROUP BY corp
UNION ALL
SELECT 'missing_group', kind, group_name, 0
FROM (SELECT 'workspace' AS kind, unnest(['CA', 'USA']) AS group_name
      UNION SELECT 'commodity', unnest(['Produce', 'Grain', 'Cattle'])
      UNION SELECT 'location', unnest(['Produce', 'Cattle', 'Grain', 'Seed', 'Others']))
ANTI JOIN contract_members USING (kind, group_name)
