SELECT c.disease, count(*) AS patients,
       coalesce(sum((SELECT sum(b.amount) FROM clean_billing b WHERE b.patient_id = c.patient_id)), 0.0)
         AS revenue
FROM (SELECT DISTINCT disease, patient_id FROM clean_medical WHERE chronic_flag = 'YES') c
GROUP BY c.disease
