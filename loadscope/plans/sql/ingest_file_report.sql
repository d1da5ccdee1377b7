WITH hdr AS (
  SELECT file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header
  FROM reading_lines GROUP BY file_name
),
names AS (
  SELECT file_name, header_no,
         list_transform(
           regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
         ) AS names
  FROM hdr
),
data AS (
  SELECT l.file_name, l.line_no, l.line, n.names,
         regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM reading_lines l JOIN names n ON l.file_name = n.file_name AND l.line_no <> n.header_no
),
ok_header AS (
  SELECT * FROM data
  WHERE list_has_all(names, ['day', 'datetime_hourly', 'hour', 'Location', 'energy',
                             'energy_normalized', 't_f', 'lmp', 'total_lmp'])
    AND len(fields) = len(names)
),
raw AS (
  SELECT file_name, line_no,
         list_transform(
           [fields[list_position(names, 'day')], fields[list_position(names, 'datetime_hourly')],
            fields[list_position(names, 'hour')], fields[list_position(names, 'Location')],
            fields[list_position(names, 'energy')], fields[list_position(names, 'energy_normalized')],
            fields[list_position(names, 't_f')], fields[list_position(names, 'lmp')],
            fields[list_position(names, 'total_lmp')]],
           lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
         ) AS v
  FROM ok_header
),
vals AS (
  SELECT file_name, line_no,
         list_transform(v, lambda x: CASE WHEN x IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A')
                                          THEN NULL ELSE x END) AS v
  FROM raw
),
typed AS (
  SELECT file_name, line_no, v,
         CASE WHEN regexp_full_match(v[1], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(v[1] AS DATE)
              WHEN regexp_full_match(v[1], '\d{1,2}/\d{1,2}/\d{4}') THEN TRY_CAST(
                regexp_extract(v[1], '/(\d{4})$', 1) || '-' || lpad(split_part(v[1], '/', 1), 2, '0') || '-'
                || lpad(split_part(v[1], '/', 2), 2, '0') AS DATE) END AS day,
         CASE WHEN regexp_full_match(v[2], '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN TRY_CAST(replace(v[2], 'T', ' ') AS TIMESTAMP)
              WHEN regexp_full_match(v[2], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN TRY_CAST(
                regexp_extract(v[2], '/(\d{4}) ', 1) || '-' || lpad(split_part(v[2], '/', 1), 2, '0') || '-'
                || lpad(split_part(v[2], '/', 2), 2, '0') || ' '
                || lpad(regexp_extract(v[2], ' (\d{1,2}):', 1), 2, '0') || ':' || regexp_extract(v[2], ':(\d{2})$', 1)
                || ':00' AS TIMESTAMP) END AS datetime_hourly,
         CASE WHEN regexp_full_match(v[3], '[+-]?\d+(\.0+)?') THEN TRY_CAST(split_part(v[3], '.', 1) AS INTEGER) END AS hour,
         v[4] AS location,
         list_transform(v[5:9], lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                               THEN TRY_CAST(x AS DOUBLE) END) AS nums
  FROM vals
),
loaded AS (
  SELECT file_name, line_no FROM typed
  WHERE (v[1] IS NULL OR day IS NOT NULL)
    AND (v[2] IS NULL OR datetime_hourly IS NOT NULL)
    AND (v[3] IS NULL OR hour IS NOT NULL)
    AND (v[5] IS NULL OR nums[1] IS NOT NULL)
    AND (v[6] IS NULL OR nums[2] IS NOT NULL)
    AND (v[7] IS NULL OR nums[3] IS NOT NULL)
    AND (v[8] IS NULL OR nums[4] IS NOT NULL)
    AND (v[9] IS NULL OR nums[5] IS NOT NULL)
),
counts AS (
  SELECT d.file_name, count(*) AS data_lines, count(ld.line_no) AS loaded
  FROM data d LEFT JOIN loaded ld ON d.file_name = ld.file_name AND d.line_no = ld.line_no
  GROUP BY d.file_name
)
SELECT n.file_name,
       list_has_all(n.names, ['day', 'datetime_hourly', 'hour', 'Location', 'energy',
                              'energy_normalized', 't_f', 'lmp', 'total_lmp']) AS header_ok,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.loaded, 0) AS loaded,
       coalesce(c.data_lines, 0) - coalesce(c.loaded, 0) AS rejected
FROM names n LEFT JOIN counts c ON n.file_name = c.file_name
