SELECT company, dataset, period_start, pull_id, fetched_at,
       strlen(coalesce(payload, '')) AS n_bytes, sha256(coalesce(payload, '')) AS sha256
FROM report_headers WHERE file_id IS NOT NULL OR names IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company, dataset, period_start
                           ORDER BY fetched_at DESC, pull_id DESC NULLS LAST) = 1
