SELECT p.city, m.disease, count(DISTINCT m.patient_id) AS patients, count(*) AS records
FROM clean_medical m JOIN clean_patients p ON p.patient_id = m.patient_id
GROUP BY ALL
