SELECT patient_id, count(*) AS visits,
       CAST(sum(CASE WHEN status = 'NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS no_shows,
       count(DISTINCT doctor_id) AS doctors, min(appointment_date) AS first_date,
       max(appointment_date) AS last_date
FROM clean_appointments WHERE patient_id IS NOT NULL GROUP BY patient_id
