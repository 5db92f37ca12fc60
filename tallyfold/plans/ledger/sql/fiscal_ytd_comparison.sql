WITH months AS (
    SELECT corp, acc_id, fiscal_year, fiscal_month,
           total(if(own_month = fiscal_month, value, 0)) AS amount,
           total(if(own_month <= fiscal_month, value, 0)) AS ytd
    FROM (SELECT *, (month(day) + 1) % 12 + 1 AS own_month,
                 unnest(range(1, 13))::INT AS fiscal_month
          FROM posted_lines)
    GROUP BY corp, acc_id, fiscal_year, fiscal_month
)
SELECT * FROM months
LEFT JOIN (SELECT corp, acc_id, fiscal_year + 1 AS fiscal_year, fiscal_month,
                  amount AS prior_amount, ytd AS prior_ytd FROM months)
    USING (corp, acc_id, fiscal_year, fiscal_month)
