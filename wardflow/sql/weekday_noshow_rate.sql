SELECT weekday, visits, no_shows,
       CAST(CAST((no_shows * 20000 + visits) // (2 * visits) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS no_show_rate
FROM (
  SELECT strftime(appointment_date, '%a') AS weekday, count(*) AS visits,
         CAST(sum(CASE WHEN status = 'NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS no_shows
  FROM clean_appointments WHERE status IN ('COMPLETED', 'NO_SHOW') GROUP BY ALL)
