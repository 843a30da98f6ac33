SELECT file_path, line_no, feed, fields FROM (
  SELECT file_path, line_no, split_part(file_path, '/', 1) AS feed,
    list_transform(
      list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                     lambda f: CASE WHEN starts_with(f, '"')
                               THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END),
      lambda v: CASE WHEN v IN ('', 'NULL', 'null') THEN NULL ELSE v END) AS fields
  FROM landed_lines
  WHERE line_no > 1 AND regexp_full_match(line, '("(?:[^"]|"")*"|[^",]*)(,("(?:[^"]|"")*"|[^",]*))*'))
WHERE len(fields) = CASE feed WHEN 'patients' THEN 5 WHEN 'doctors' THEN 3 WHEN 'appointments' THEN 6
                              WHEN 'billing' THEN 5 WHEN 'medical' THEN 5 END
