SELECT patient_sk, patient_id, name, gender, age, city, start_date, end_date, is_current
FROM dim_patient
