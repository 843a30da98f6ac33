SELECT disease, severity, count(*) AS records, count(DISTINCT patient_id) AS patients
FROM clean_medical GROUP BY ALL
