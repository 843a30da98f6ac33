SELECT appointment_id, patient_id, doctor_id, appointment_date, status, visit_type, load_ts
FROM clean_appointments
