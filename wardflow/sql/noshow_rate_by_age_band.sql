SELECT age_band, visits, no_shows,
       CAST(CAST((no_shows * 20000 + visits) // (2 * visits) AS DECIMAL(20,0)) / 100 AS DECIMAL(10,2))
         AS no_show_rate
FROM (
  SELECT CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band, count(*) AS visits,
         CAST(sum(CASE WHEN a.status = 'NO_SHOW' THEN 1 ELSE 0 END) AS BIGINT) AS no_shows
  FROM clean_appointments a JOIN clean_patients p ON p.patient_id = a.patient_id
  WHERE a.status IN ('COMPLETED', 'NO_SHOW')
  GROUP BY ALL)
