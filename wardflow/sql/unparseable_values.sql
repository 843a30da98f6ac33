SELECT 'patients' AS feed, 'age' AS column_name, age AS value, count(*) AS rows
FROM patients_raw
WHERE age IS NOT NULL AND NOT regexp_full_match(age, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
GROUP BY age
UNION ALL
SELECT 'billing', 'amount', amount, count(*) FROM billing_raw
WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
GROUP BY amount
UNION ALL
SELECT 'appointments', 'appointment_date', appointment_date, count(*) FROM appointments_parsed
WHERE appointment_date IS NOT NULL AND date_value IS NULL GROUP BY appointment_date
UNION ALL
SELECT 'billing', 'billing_date', billing_date, count(*) FROM billing_parsed
WHERE billing_date IS NOT NULL AND date_value IS NULL GROUP BY billing_date
