SELECT doctor_id, appointment_date, count(*) AS appointments,
       CAST(sum(CASE WHEN status = 'COMPLETED' THEN 1 ELSE 0 END) AS BIGINT) AS completed,
       CAST(sum(CASE WHEN status = 'NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS no_shows
FROM clean_appointments GROUP BY doctor_id, appointment_date
