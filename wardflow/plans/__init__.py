"""The warehouse jobs: validation, error log, star schema, anomalies, KPIs."""
