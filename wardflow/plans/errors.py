"""The error log: one row per raw row that breaks a feed's rule.

Logging does not quarantine: a logged row with a key still goes on to
cleaning with defaults. Copies are logged once each. The payload keeps the raw
strings as a compact JSON object with null pairs left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import is_numeric, json_payload, parse_date


def run_time(run_ts: dt.datetime | None = None) -> Column:
    """The run's timestamp, fixed once per run (the wall clock by default)."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts).cast("timestamp_ntz")


def _log_rows(df: DataFrame, table: str, error_type: str, payload: Column,
              run_ts: dt.datetime | None) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(error_type).alias("error_type"),
                     payload.alias("record_data"), run_time(run_ts).alias("error_time"))


def patient_errors(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """A missing id, or an age that is missing or not a number."""
    bad = raw.filter(F.col("patient_id").isNull() | ~is_numeric("age"))
    return _log_rows(bad, "PATIENTS", "INVALID_DATA",
                     json_payload(patient_id="patient_id", age="age"), run_ts)


def appointment_errors(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """A date that is missing or does not parse; the id may be null."""
    bad = raw.filter(parse_date("appointment_date").isNull())
    return _log_rows(bad, "APPOINTMENTS", "INVALID_DATE",
                     json_payload(appointment_id="appointment_id", date="appointment_date"),
                     run_ts)


def billing_errors(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """An amount that is missing or not a number. Bad bill dates are not logged."""
    bad = raw.filter(~is_numeric("amount"))
    return _log_rows(bad, "BILLING", "INVALID_AMOUNT",
                     json_payload(billing_id="billing_id", amount="amount"), run_ts)


def error_log(patients_raw: DataFrame, appointments_raw: DataFrame, billing_raw: DataFrame,
              run_ts: dt.datetime | None = None) -> DataFrame:
    """The bag union of the three rules; nothing is deduplicated."""
    return (patient_errors(patients_raw, run_ts)
            .unionByName(appointment_errors(appointments_raw, run_ts))
            .unionByName(billing_errors(billing_raw, run_ts)))


# Which rule checks which feed, and the error predicate, for per-batch reports.
ERROR_RULES = {
    "patients": lambda: F.col("patient_id").isNull() | ~is_numeric("age"),
    "appointments": lambda: parse_date("appointment_date").isNull(),
    "billing": lambda: ~is_numeric("amount"),
}
