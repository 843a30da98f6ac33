SELECT a.patient_id, CAST(a.visits AS BIGINT) AS visits,
       CAST(c.chronic_diseases AS BIGINT) AS chronic_diseases
FROM (SELECT patient_id, count(*) AS visits FROM clean_appointments
      WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 10) a
JOIN (SELECT patient_id, count(DISTINCT disease) AS chronic_diseases FROM clean_medical
      WHERE chronic_flag = 'YES' GROUP BY patient_id) c ON c.patient_id = a.patient_id
