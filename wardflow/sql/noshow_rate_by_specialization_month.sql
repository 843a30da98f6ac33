SELECT specialization, year, month, appointments, no_shows,
       CAST(CAST((no_shows * 20000 + appointments) // (2 * appointments) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS no_show_rate
FROM (
  SELECT d.specialization, CAST(year(a.appointment_date) AS INTEGER) AS year,
         CAST(month(a.appointment_date) AS INTEGER) AS month, count(*) AS appointments,
         CAST(sum(CASE WHEN a.status = 'NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS no_shows
  FROM clean_appointments a JOIN dim_doctor d ON d.doctor_id = a.doctor_id AND d.is_current
  GROUP BY ALL)
