WITH sightings AS (
    SELECT DISTINCT company, entity, id, extracted_at, name, active,
           [name, active::VARCHAR, acct_num, account_type, due_days::VARCHAR, parent_ref.value,
            income_account_ref.value, expense_account_ref.value] AS state,
           dense_rank() OVER (PARTITION BY company, entity ORDER BY extracted_at) AS snapshot_no
    FROM dimension_snapshots
), runs AS (
    SELECT company, entity, id, name, active, min(extracted_at) AS valid_from,
           count(*)::INT AS n_snapshots, max(snapshot_no) + 1 AS snapshot_no
    FROM (SELECT *, snapshot_no - row_number() OVER (
                        PARTITION BY company, entity, id, state ORDER BY snapshot_no) AS run
          FROM sightings)
    GROUP BY company, entity, id, name, active, state, run
)
SELECT company, entity, id, valid_from, valid_to,
       CASE WHEN is_there THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by,
       name, active, n_snapshots
FROM runs
LEFT JOIN (SELECT DISTINCT company, entity, snapshot_no, extracted_at AS valid_to FROM sightings)
    USING (company, entity, snapshot_no)
LEFT JOIN (SELECT company, entity, id, snapshot_no, true AS is_there FROM sightings)
    USING (company, entity, id, snapshot_no)
