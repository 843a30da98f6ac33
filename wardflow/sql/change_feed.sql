SELECT feed, src_file, max(load_ts) AS load_ts, count(*) AS rows FROM (
  SELECT 'patients' AS feed, src_file, load_ts FROM patients_raw
  UNION ALL SELECT 'doctors', src_file, load_ts FROM doctors_raw
  UNION ALL SELECT 'appointments', src_file, load_ts FROM appointments_raw
  UNION ALL SELECT 'billing', src_file, load_ts FROM billing_raw
  UNION ALL SELECT 'medical', src_file, load_ts FROM medical_raw)
GROUP BY feed, src_file
