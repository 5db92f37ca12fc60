SELECT file_id, node_path, company AS corp,
       coalesce(nullif(record['num'], ''), nullif(record['#'], ''), nullif(record['no.'], ''))
           AS doc_number,
       record[location_column] AS location, record[location_column || '_id'] AS location_id,
       record[class_column] AS class, record[class_column || '_id'] AS class_id, class_column
FROM (SELECT *,
             CASE WHEN record['location'] <> '' THEN 'location'
                  WHEN record['farm'] <> '' THEN 'farm' END AS location_column,
             CASE WHEN record['class'] <> '' THEN 'class'
                  WHEN record['division'] <> '' THEN 'division' END AS class_column
      FROM report_leaves WHERE dataset = 'pl' AND file_id IS NOT NULL)
