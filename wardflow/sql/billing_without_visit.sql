SELECT b.billing_id, b.patient_id, b.billing_date, b.amount
FROM clean_billing b
WHERE NOT EXISTS (SELECT 1 FROM clean_appointments a
                  WHERE a.patient_id = b.patient_id AND a.appointment_date = b.billing_date)
