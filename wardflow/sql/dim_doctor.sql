SELECT doctor_sk, doctor_id, doctor_name, specialization, start_date, end_date, is_current
FROM dim_doctor
