SELECT c.full_date, c.weekday,
       (SELECT count(*) FROM clean_appointments a WHERE a.appointment_date = c.full_date) AS appointments,
       (SELECT count(*) FROM clean_appointments a
         WHERE a.appointment_date = c.full_date AND a.status = 'NO_SHOW') AS no_shows,
       (SELECT count(*) FROM clean_billing b WHERE b.billing_date = c.full_date) AS bills,
       (SELECT coalesce(sum(b.amount), 0.0) FROM clean_billing b
         WHERE b.billing_date = c.full_date) AS billed
FROM dim_date c
