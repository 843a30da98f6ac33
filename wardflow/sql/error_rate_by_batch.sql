SELECT feed, load_ts, rows, error_rows,
       CAST(CAST((error_rows * 20000 + rows) // (2 * rows) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2))
         AS error_pct
FROM (
  SELECT 'patients' AS feed, load_ts, count(*) AS rows,
         CAST(sum(CASE WHEN patient_id IS NULL
                  OR NOT coalesce(regexp_full_match(age, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), FALSE)
                  THEN 1 ELSE 0 END) AS BIGINT) AS error_rows
  FROM patients_raw GROUP BY load_ts
  UNION ALL
  SELECT 'appointments', load_ts, count(*),
         CAST(sum(CASE WHEN date_value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
  FROM appointments_parsed GROUP BY load_ts
  UNION ALL
  SELECT 'billing', load_ts, count(*),
         CAST(sum(CASE WHEN NOT coalesce(regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*'), FALSE)
                  THEN 1 ELSE 0 END) AS BIGINT)
  FROM billing_raw GROUP BY load_ts)
