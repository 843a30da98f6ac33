SELECT patient_id, name, gender, age, city, start_date FROM dim_patient WHERE is_current
