SELECT CAST(row_number() OVER (ORDER BY load_ts, md5(concat_ws(chr(1), disease, chronic_flag)),
                               disease, chronic_flag) AS BIGINT) AS diagnosis_sk,
       disease AS disease_name, chronic_flag
FROM (
  SELECT DISTINCT m.disease, m.chronic_flag, m.load_ts
  FROM clean_medical m
  WHERE m.load_ts = (SELECT min(x.load_ts) FROM clean_medical x WHERE x.disease = m.disease))
