SELECT feed, column_name, rows, rows - non_null AS nulls, distinct_values FROM (
  SELECT 'patients' AS feed, unnest(['patient_id', 'name', 'gender', 'age', 'city']) AS column_name,
         count(*) AS rows,
         unnest([count(patient_id), count(name), count(gender), count(age), count(city)]) AS non_null,
         unnest([count(DISTINCT patient_id), count(DISTINCT name), count(DISTINCT gender),
                 count(DISTINCT age), count(DISTINCT city)]) AS distinct_values
  FROM patients_raw
  UNION ALL
  SELECT 'doctors', unnest(['doctor_id', 'doctor_name', 'specialization']), count(*),
         unnest([count(doctor_id), count(doctor_name), count(specialization)]),
         unnest([count(DISTINCT doctor_id), count(DISTINCT doctor_name), count(DISTINCT specialization)])
  FROM doctors_raw
  UNION ALL
  SELECT 'appointments',
         unnest(['appointment_id', 'patient_id', 'doctor_id', 'appointment_date', 'status', 'visit_type']),
         count(*),
         unnest([count(appointment_id), count(patient_id), count(doctor_id), count(appointment_date),
                 count(status), count(visit_type)]),
         unnest([count(DISTINCT appointment_id), count(DISTINCT patient_id), count(DISTINCT doctor_id),
                 count(DISTINCT appointment_date), count(DISTINCT status), count(DISTINCT visit_type)])
  FROM appointments_raw
  UNION ALL
  SELECT 'billing', unnest(['billing_id', 'patient_id', 'billing_date', 'amount', 'payment_method']),
         count(*),
         unnest([count(billing_id), count(patient_id), count(billing_date), count(amount),
                 count(payment_method)]),
         unnest([count(DISTINCT billing_id), count(DISTINCT patient_id), count(DISTINCT billing_date),
                 count(DISTINCT amount), count(DISTINCT payment_method)])
  FROM billing_raw
  UNION ALL
  SELECT 'medical', unnest(['record_id', 'patient_id', 'disease', 'severity', 'chronic_flag']),
         count(*),
         unnest([count(record_id), count(patient_id), count(disease), count(severity),
                 count(chronic_flag)]),
         unnest([count(DISTINCT record_id), count(DISTINCT patient_id), count(DISTINCT disease),
                 count(DISTINCT severity), count(DISTINCT chronic_flag)])
  FROM medical_raw)
