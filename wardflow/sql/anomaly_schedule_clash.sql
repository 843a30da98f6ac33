SELECT patient_id, appointment_date, count(DISTINCT doctor_id) AS doctors,
       count(*) AS appointments
FROM clean_appointments
WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL
GROUP BY patient_id, appointment_date
HAVING count(DISTINCT doctor_id) >= 2
