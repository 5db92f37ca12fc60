-- Every step from each account up through its parents, until an id would repeat.
WITH RECURSIVE accounts AS (
    SELECT company, id, coalesce(name, '') AS name, parent_ref.value AS parent_id
    FROM current_objects WHERE entity = 'Account'
), climb AS (
    SELECT company, id AS acc_id, id AS reached_id, parent_id, [id] AS seen, name AS full_name
    FROM accounts
    UNION ALL
    SELECT c.company, c.acc_id, a.id, a.parent_id, c.seen || [a.id], a.name || ':' || c.full_name
    FROM climb c JOIN accounts a ON a.company = c.company AND a.id = c.parent_id
    WHERE NOT list_contains(c.seen, a.id)
)
SELECT * FROM climb
