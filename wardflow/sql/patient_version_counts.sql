SELECT patient_id, count(*) AS versions, count(DISTINCT city) AS cities,
       min(start_date) AS first_start
FROM dim_patient GROUP BY patient_id
