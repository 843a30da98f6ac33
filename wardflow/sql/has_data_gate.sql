SELECT feed, CAST(n AS BIGINT) AS pending_rows, n > 0 AS has_data
FROM (
  SELECT feed, sum(pending) AS n, min(ord) AS ord FROM (
    SELECT f.feed, f.ord, CASE WHEN r.src_file IS NOT NULL
             AND r.src_file NOT IN (SELECT file_path FROM consumed_files) THEN 1 ELSE 0 END AS pending
    FROM (VALUES ('patients', 1), ('doctors', 2), ('appointments', 3), ('billing', 4), ('medical', 5),
                 ('any', 6)) f(feed, ord)
    LEFT JOIN (
      SELECT 'patients' AS feed, src_file FROM patients_raw
      UNION ALL SELECT 'doctors', src_file FROM doctors_raw
      UNION ALL SELECT 'appointments', src_file FROM appointments_raw
      UNION ALL SELECT 'billing', src_file FROM billing_raw
      UNION ALL SELECT 'medical', src_file FROM medical_raw) r
      ON r.feed = f.feed OR f.feed = 'any')
  GROUP BY feed)
