SELECT appointment_id, status, load_ts, sends FROM (
  SELECT appointment_id, status, load_ts, count(*) OVER (PARTITION BY appointment_id) AS sends,
         row_number() OVER (PARTITION BY appointment_id ORDER BY load_ts DESC,
           patient_id DESC NULLS LAST, doctor_id DESC NULLS LAST, appointment_date DESC NULLS LAST,
           status DESC NULLS LAST, visit_type DESC NULLS LAST) AS rn
  FROM appointments_raw WHERE appointment_id IS NOT NULL)
WHERE rn = 1
