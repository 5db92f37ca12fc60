WITH documents AS (
    SELECT *, (date_trunc('month', day) + INTERVAL 1 MONTH)::DATE + 14 AS deadline,
           arrived > deadline AS is_late, abs(total_amt) AS size
    FROM current_documents
    JOIN (SELECT company, entity, id, utc_day(min(extracted_at)) AS arrived
          FROM txn_documents GROUP BY ALL) USING (company, entity, id)
    WHERE day IS NOT NULL
)
SELECT company, month_of(day) AS year_month_key, count(*) AS n_documents,
       count(*) FILTER (is_late) AS n_late, total(if(is_late, size, 0)) AS late_amount,
       count(*) FILTER (NOT is_late AND utc_day(meta_data.last_updated_time) > deadline)
           AS n_edited_late,
       max(arrived - day)::INT AS max_lag_days
FROM documents GROUP BY ALL
