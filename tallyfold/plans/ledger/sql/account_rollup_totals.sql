SELECT corp, fiscal_year, counts_for AS acc_id, total(if(is_own, value, 0)) AS own_amount,
       total(value) AS total_amount, count(*) AS n_lines
FROM (SELECT corp, fiscal_year, value, coalesce(reached_id, l.acc_id) AS counts_for,
             counts_for = l.acc_id AS is_own
      FROM posted_lines l LEFT JOIN account_climbs c ON c.company = l.corp AND c.acc_id = l.acc_id)
GROUP BY ALL
