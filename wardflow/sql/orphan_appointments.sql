SELECT a.appointment_id, a.patient_id, a.doctor_id,
       CASE WHEN p.patient_id IS NULL AND d.doctor_id IS NULL THEN 'BOTH'
            WHEN p.patient_id IS NULL THEN 'PATIENT' ELSE 'DOCTOR' END AS missing
FROM clean_appointments a
LEFT JOIN clean_patients p ON p.patient_id = a.patient_id
LEFT JOIN clean_doctors d ON d.doctor_id = a.doctor_id
WHERE p.patient_id IS NULL OR d.doctor_id IS NULL
