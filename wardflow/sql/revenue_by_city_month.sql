SELECT p.city, CAST(year(b.billing_date) AS INTEGER) AS year,
       CAST(month(b.billing_date) AS INTEGER) AS month, count(*) AS bills,
       sum(b.amount) AS revenue
FROM clean_billing b JOIN clean_patients p ON p.patient_id = b.patient_id
GROUP BY ALL
