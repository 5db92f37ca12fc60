-- The group of each mapped value.
SELECT kind, member, if(count(DISTINCT group_name) > 1, 'Conflict', min(group_name)) AS group_name
FROM contract_members WHERE member IS NOT NULL GROUP BY ALL
