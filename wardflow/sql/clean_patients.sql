SELECT patient_id, name, gender, age, city, load_ts FROM clean_patients
