SELECT fiscal_year, coalesce(w.group_name, 'Unmapped') AS workspace,
       coalesce(l.group_name, 'Unmapped') AS location_group,
       coalesce(c.group_name, 'Unmapped') AS commodity_group,
       count(*) AS n_lines, total(value) AS amount
FROM posted_lines
LEFT JOIN member_groups w ON w.kind = 'workspace' AND w.member = corp
LEFT JOIN member_groups l ON l.kind = 'location' AND l.member = location
LEFT JOIN member_groups c ON c.kind = 'commodity' AND c.member = product_service
GROUP BY ALL
