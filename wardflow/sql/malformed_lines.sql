SELECT file_path, line_no, line, field_count FROM (
  SELECT file_path, line_no, line, split_part(file_path, '/', 1) AS feed,
    CASE WHEN regexp_full_match(line, '("(?:[^"]|"")*"|[^",]*)(,("(?:[^"]|"")*"|[^",]*))*')
         THEN CAST(len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)) AS INTEGER)
    END AS field_count
  FROM landed_lines WHERE line_no > 1)
WHERE field_count IS NULL OR field_count <> CASE feed WHEN 'patients' THEN 5 WHEN 'doctors' THEN 3
  WHEN 'appointments' THEN 6 WHEN 'billing' THEN 5 WHEN 'medical' THEN 5 END
