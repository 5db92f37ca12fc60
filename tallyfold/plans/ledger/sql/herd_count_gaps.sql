SELECT location, l.year_month_key, count(*) AS n_lines, total(value) AS amount,
       total(abs(value)) AS volume,
       (SELECT count(*) FROM herd_inventory
        WHERE master_location = location AND month_of(counted_on) = l.year_month_key) AS n_counts
FROM posted_lines l JOIN allocation_eligibility USING (line_id)
WHERE status IN ('out_of_range', 'no_weights')
GROUP BY location, l.year_month_key
