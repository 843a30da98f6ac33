SELECT record_id, patient_id, disease, severity, chronic_flag, load_ts FROM clean_medical
