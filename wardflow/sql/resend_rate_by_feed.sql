SELECT feed, keys, resent_keys,
       CAST(CAST((resent_keys * 20000 + keys) // (2 * keys) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2))
         AS resent_pct
FROM (
  SELECT feed, count(*) AS keys, CAST(sum(CASE WHEN batches >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS resent_keys
  FROM (
    SELECT 'patients' AS feed, patient_id AS k, count(DISTINCT load_ts) AS batches
    FROM patients_raw WHERE patient_id IS NOT NULL GROUP BY patient_id
    UNION ALL SELECT 'doctors', doctor_id, count(DISTINCT load_ts)
    FROM doctors_raw WHERE doctor_id IS NOT NULL GROUP BY doctor_id
    UNION ALL SELECT 'appointments', appointment_id, count(DISTINCT load_ts)
    FROM appointments_raw WHERE appointment_id IS NOT NULL GROUP BY appointment_id
    UNION ALL SELECT 'billing', billing_id, count(DISTINCT load_ts)
    FROM billing_raw WHERE billing_id IS NOT NULL GROUP BY billing_id
    UNION ALL SELECT 'medical', record_id, count(DISTINCT load_ts)
    FROM medical_raw WHERE record_id IS NOT NULL GROUP BY record_id)
  GROUP BY feed)
