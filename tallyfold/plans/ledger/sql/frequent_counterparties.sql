SELECT lower(trim(name, ' ')) AS counterparty, count(*) AS approx_lines,
       (sum(count(*)) OVER ())::BIGINT AS n_total
FROM ledger_lines WHERE counterparty <> ''
GROUP BY counterparty
QUALIFY approx_lines * 200 >= n_total
