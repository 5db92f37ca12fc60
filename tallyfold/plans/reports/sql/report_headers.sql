-- Every file and every answered pull, with its column names if the header is readable.
WITH texts AS (
    SELECT 'file ' || file_id AS report, * FROM report_files
    UNION ALL BY NAME
    SELECT 'pull ' || pull_id AS report, * FROM report_pulls WHERE http_status = 200
), parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM texts
), titled AS (
    SELECT *,
           CASE WHEN json_type(body, '$.Columns.Column') = 'ARRAY'
                 AND json_array_length(body, '$.Columns.Column') = len(list_filter(
                     json_type(body, '$.Columns.Column[*].ColTitle'), lambda t: t = 'VARCHAR'))
                THEN body ->> '$.Columns.Column[*].ColTitle' END AS titles
    FROM parsed
)
SELECT *, list_transform(titles, lambda t: lower(replace(replace(t, ' ', '_'), '/', '_'))) AS names
FROM titled
