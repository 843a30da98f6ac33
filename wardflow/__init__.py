"""wardflow: a Spark-native hospital operations warehouse.

Raw CSV feeds of patients, doctors, appointments, bills and medical records
are cleaned batch by batch into typed validated tables, conformed into a star
schema with patient and doctor history, checked for anomalies, and reported as
KPIs. Every job is a function from DataFrames to DataFrames, so the same code
runs as a one-shot batch job over the whole history or inside a Structured
Streaming micro-batch.
"""

__version__ = "0.1.0"
