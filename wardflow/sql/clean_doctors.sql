SELECT doctor_id, doctor_name, specialization, load_ts FROM clean_doctors
