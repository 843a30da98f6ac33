, events AS (
  SELECT patient_id, appointment_date AS event_date, 'VISIT' AS event_type, appointment_id AS record_id,
         status AS detail, CAST(NULL AS DOUBLE) AS amount FROM clean_appointments
  UNION ALL
  SELECT patient_id, billing_date, 'BILL', billing_id, NULL, amount FROM clean_billing
  UNION ALL
  SELECT patient_id, CAST(load_ts AS DATE), 'DIAGNOSIS', record_id, disease, NULL FROM clean_medical
)
SELECT patient_id, row_number() OVER w AS event_no, event_date, event_type, record_id, detail, amount,
       CAST(event_date - lag(event_date) OVER w AS INTEGER) AS days_since_previous
FROM events WHERE patient_id IS NOT NULL
WINDOW w AS (PARTITION BY patient_id
             ORDER BY event_date, event_type, record_id NULLS FIRST, detail NULLS FIRST)
