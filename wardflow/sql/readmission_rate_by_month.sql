SELECT year, month, stays, readmitted,
       CAST(CAST((readmitted * 20000 + stays) // (2 * stays) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2))
         AS readmission_rate
FROM (
  SELECT CAST(year(s.appointment_date) AS INTEGER) AS year,
         CAST(month(s.appointment_date) AS INTEGER) AS month,
         CAST(sum(s.stays) AS BIGINT) AS stays,
         CAST(sum(CASE WHEN EXISTS (
                SELECT 1 FROM clean_appointments x
                WHERE x.patient_id = s.patient_id AND x.visit_type = 'INPATIENT'
                  AND x.status = 'COMPLETED'
                  AND x.appointment_date > s.appointment_date
                  AND x.appointment_date <= s.appointment_date + 30) THEN s.stays ELSE 0 END)
              AS BIGINT) AS readmitted
  FROM (SELECT patient_id, appointment_date, count(*) AS stays FROM clean_appointments
        WHERE visit_type = 'INPATIENT' AND status = 'COMPLETED' AND patient_id IS NOT NULL
        GROUP BY patient_id, appointment_date) s
  GROUP BY ALL)
