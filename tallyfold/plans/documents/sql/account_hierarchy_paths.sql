SELECT company, acc_id,
       CASE WHEN parent_id IS NULL THEN 'ok' WHEN list_contains(seen, parent_id) THEN 'loop'
            ELSE 'lost_parent' END AS status,
       if(parent_id IS NULL, reached_id, NULL) AS root_id,
       if(parent_id IS NULL, len(seen) - 1, NULL)::INT AS depth,
       if(parent_id IS NULL, full_name, NULL) AS full_name
FROM account_climbs
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY company, acc_id)
