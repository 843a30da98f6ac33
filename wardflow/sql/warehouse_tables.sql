-- Parsed raw fields. Numbers: optional sign, digits, optional fraction and
-- exponent, white space around; rounded half away from zero. Dates: the
-- three exact layouts, real days only.
patients_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
         THEN try_cast(round(try_cast(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT)
    END AS age_value
  FROM patients_raw
),
appointments_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(appointment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(appointment_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(appointment_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
           THEN CAST(try_strptime(appointment_date, '%d-%b-%Y') AS DATE)
         WHEN regexp_full_match(appointment_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(appointment_date, '%m/%d/%Y') AS DATE)
    END AS date_value
  FROM appointments_raw
),
billing_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(billing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(billing_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(billing_date, '[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
           THEN CAST(try_strptime(billing_date, '%d-%b-%Y') AS DATE)
         WHEN regexp_full_match(billing_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(billing_date, '%m/%d/%Y') AS DATE)
    END AS date_value,
    CASE WHEN regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
         THEN round(try_cast(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE))
    END AS amount_value
  FROM billing_raw
),
-- The patient after each batch that touched it: the batch's greatest row,
-- defaulted, with the gender of the first batch.
patient_states AS (
  SELECT patient_id, load_ts,
    coalesce(name, 'UNKNOWN') AS name,
    first_value(gender) OVER (PARTITION BY patient_id ORDER BY load_ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gender,
    coalesce(age_value, 0) AS age,
    coalesce(city, 'UNKNOWN') AS city
  FROM (
    SELECT * FROM patients_parsed WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, load_ts
      ORDER BY name DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST,
               city DESC NULLS LAST) = 1)
),
clean_patients AS (
  SELECT patient_id, name, gender, age, city, load_ts FROM patient_states
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY load_ts DESC) = 1
),
clean_doctors AS (
  SELECT doctor_id, coalesce(doctor_name, 'UNKNOWN') AS doctor_name,
         coalesce(specialization, 'GENERAL') AS specialization, load_ts
  FROM (
    SELECT * FROM doctors_raw WHERE doctor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doctor_id
      ORDER BY load_ts, doctor_name DESC NULLS LAST, specialization DESC NULLS LAST) = 1)
),
clean_appointments AS (
  SELECT appointment_id, patient_id, doctor_id,
         coalesce(date_value, CAST(load_ts AS DATE)) AS appointment_date,
         coalesce(status, 'UNKNOWN') AS status, coalesce(visit_type, 'OUTPATIENT') AS visit_type,
         load_ts
  FROM (
    SELECT * FROM appointments_parsed WHERE appointment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appointment_id
      ORDER BY load_ts, patient_id DESC NULLS LAST, doctor_id DESC NULLS LAST,
               appointment_date DESC NULLS LAST, status DESC NULLS LAST,
               visit_type DESC NULLS LAST) = 1)
),
clean_billing AS (
  SELECT billing_id, patient_id, coalesce(date_value, CAST(load_ts AS DATE)) AS billing_date,
         CAST(coalesce(amount_value, 0) AS DOUBLE) AS amount, load_ts
  FROM (
    SELECT * FROM billing_parsed WHERE billing_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY billing_id
      ORDER BY load_ts, patient_id DESC NULLS LAST, billing_date DESC NULLS LAST,
               amount DESC NULLS LAST, payment_method DESC NULLS LAST) = 1)
),
clean_medical AS (
  SELECT record_id, patient_id, coalesce(disease, 'UNKNOWN') AS disease,
         coalesce(severity, 'LOW') AS severity, coalesce(chronic_flag, 'NO') AS chronic_flag, load_ts
  FROM (
    SELECT * FROM medical_raw WHERE patient_id IS NOT NULL AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id
      ORDER BY load_ts, patient_id DESC NULLS LAST, disease DESC NULLS LAST,
               severity DESC NULLS LAST, chronic_flag DESC NULLS LAST) = 1
    UNION ALL
    SELECT * FROM medical_raw WHERE patient_id IS NOT NULL AND record_id IS NULL)
),
-- Patient history: a version opens at the first state and whenever city or
-- age differs from the state before. Keys number rows in (batch, md5, id) order.
patient_versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS rn, lag(city) OVER w AS prev_city, lag(age) OVER w AS prev_age
    FROM patient_states WINDOW w AS (PARTITION BY patient_id ORDER BY load_ts))
  WHERE rn = 1 OR prev_city IS DISTINCT FROM city OR prev_age IS DISTINCT FROM age
),
dim_patient AS (
  SELECT CAST(row_number() OVER (ORDER BY load_ts, md5(patient_id), patient_id) AS BIGINT) AS patient_sk,
         patient_id, name, gender, age, city, CAST(load_ts AS DATE) AS start_date,
         lead(CAST(load_ts AS DATE)) OVER (PARTITION BY patient_id ORDER BY load_ts) AS end_date,
         lead(load_ts) OVER (PARTITION BY patient_id ORDER BY load_ts) IS NULL AS is_current
  FROM patient_versions
),
dim_doctor AS (
  SELECT CAST(row_number() OVER (ORDER BY load_ts, md5(doctor_id), doctor_id) AS BIGINT) AS doctor_sk,
         doctor_id, doctor_name, specialization, CAST(load_ts AS DATE) AS start_date,
         CAST(NULL AS DATE) AS end_date, TRUE AS is_current
  FROM clean_doctors
),
diagnosis_first AS (
  SELECT disease, chronic_flag, load_ts FROM clean_medical
  QUALIFY row_number() OVER (PARTITION BY disease ORDER BY load_ts, chronic_flag DESC) = 1
),
dim_diagnosis AS (
  SELECT CAST(row_number() OVER (ORDER BY load_ts, md5(disease), disease) AS BIGINT) AS diagnosis_sk,
         disease AS disease_name, chronic_flag
  FROM diagnosis_first
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, d AS full_date,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(year(d) AS INTEGER) AS year, strftime(d, '%a') AS weekday
  FROM (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS d FROM range(1000) t(i))
),
