-- The last sound pull of each slice.
SELECT * FROM sound_reports WHERE pull_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company, dataset, period_start ORDER BY fetched_at DESC, pull_id DESC) = 1
