, doctor_states AS (
  SELECT doctor_id, load_ts, coalesce(specialization, 'GENERAL') AS specialization
  FROM doctors_raw WHERE doctor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doctor_id, load_ts
    ORDER BY doctor_name DESC NULLS LAST, specialization DESC NULLS LAST) = 1
)
-- The last state loaded by the end of the visit's day is the one that held.
SELECT a.appointment_id, a.appointment_date, a.status,
       (SELECT arg_max(age, load_ts) FROM patient_states p
        WHERE p.patient_id = a.patient_id AND CAST(p.load_ts AS DATE) <= a.appointment_date) AS age,
       (SELECT arg_max(city, load_ts) FROM patient_states p
        WHERE p.patient_id = a.patient_id AND CAST(p.load_ts AS DATE) <= a.appointment_date) AS city,
       (SELECT arg_max(specialization, load_ts) FROM doctor_states d
        WHERE d.doctor_id = a.doctor_id AND CAST(d.load_ts AS DATE) <= a.appointment_date) AS specialization
FROM clean_appointments a
