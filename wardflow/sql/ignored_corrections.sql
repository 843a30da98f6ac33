SELECT 'doctors' AS feed, r.doctor_id AS record_id, count(DISTINCT r.load_ts) AS corrections
FROM doctors_raw r JOIN (
  SELECT * FROM doctors_raw WHERE doctor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY load_ts,
    doctor_name DESC NULLS LAST, specialization DESC NULLS LAST) = 1) k USING (doctor_id)
WHERE r.load_ts > k.load_ts
  AND (r.doctor_name IS DISTINCT FROM k.doctor_name OR r.specialization IS DISTINCT FROM k.specialization)
GROUP BY r.doctor_id
UNION ALL
SELECT 'appointments', r.appointment_id, count(DISTINCT r.load_ts)
FROM appointments_raw r JOIN (
  SELECT * FROM appointments_raw WHERE appointment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY load_ts,
    patient_id DESC NULLS LAST, doctor_id DESC NULLS LAST, appointment_date DESC NULLS LAST,
    status DESC NULLS LAST, visit_type DESC NULLS LAST) = 1) k USING (appointment_id)
WHERE r.load_ts > k.load_ts
  AND (r.patient_id IS DISTINCT FROM k.patient_id OR r.doctor_id IS DISTINCT FROM k.doctor_id
       OR r.appointment_date IS DISTINCT FROM k.appointment_date
       OR r.status IS DISTINCT FROM k.status OR r.visit_type IS DISTINCT FROM k.visit_type)
GROUP BY r.appointment_id
UNION ALL
SELECT 'billing', r.billing_id, count(DISTINCT r.load_ts)
FROM billing_raw r JOIN (
  SELECT * FROM billing_raw WHERE billing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY load_ts,
    patient_id DESC NULLS LAST, billing_date DESC NULLS LAST, amount DESC NULLS LAST,
    payment_method DESC NULLS LAST) = 1) k USING (billing_id)
WHERE r.load_ts > k.load_ts
  AND (r.patient_id IS DISTINCT FROM k.patient_id OR r.billing_date IS DISTINCT FROM k.billing_date
       OR r.amount IS DISTINCT FROM k.amount OR r.payment_method IS DISTINCT FROM k.payment_method)
GROUP BY r.billing_id
UNION ALL
SELECT 'medical', r.record_id, count(DISTINCT r.load_ts)
FROM medical_raw r JOIN (
  SELECT * FROM medical_raw WHERE record_id IS NOT NULL AND patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY load_ts,
    patient_id DESC NULLS LAST, disease DESC NULLS LAST, severity DESC NULLS LAST,
    chronic_flag DESC NULLS LAST) = 1) k USING (record_id)
WHERE r.load_ts > k.load_ts
  AND (r.patient_id IS DISTINCT FROM k.patient_id OR r.disease IS DISTINCT FROM k.disease
       OR r.severity IS DISTINCT FROM k.severity OR r.chronic_flag IS DISTINCT FROM k.chronic_flag)
GROUP BY r.record_id
