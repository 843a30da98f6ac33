SELECT appointment_id, date_value AS appointment_date, load_ts,
       CAST(CAST(load_ts AS DATE) - date_value AS INTEGER) AS lag_days
FROM appointments_parsed
WHERE date_value IS NOT NULL AND CAST(load_ts AS DATE) - date_value > 28
