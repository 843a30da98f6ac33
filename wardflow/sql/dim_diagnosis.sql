SELECT diagnosis_sk, disease_name, chronic_flag FROM dim_diagnosis
