SELECT billing_id, patient_id, billing_date, amount, load_ts FROM clean_billing
