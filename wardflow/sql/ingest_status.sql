SELECT 'patients' AS feed, count(DISTINCT src_file) AS files, count(*) AS rows, max(load_ts) AS last_load_ts FROM patients_raw
UNION ALL SELECT 'doctors', count(DISTINCT src_file), count(*), max(load_ts) FROM doctors_raw
UNION ALL SELECT 'appointments', count(DISTINCT src_file), count(*), max(load_ts) FROM appointments_raw
UNION ALL SELECT 'billing', count(DISTINCT src_file), count(*), max(load_ts) FROM billing_raw
UNION ALL SELECT 'medical', count(DISTINCT src_file), count(*), max(load_ts) FROM medical_raw
