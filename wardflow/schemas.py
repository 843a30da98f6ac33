"""Declared schemas of every table. Nothing is ever inferred from files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """One CSV feed: its raw table, key column and fields in file order."""

    name: str
    raw_table: str
    validated_table: str
    key: str
    fields: tuple[str, ...]

    @property
    def raw_schema(self) -> T.StructType:
        cols = [T.StructField(c, T.StringType()) for c in self.fields]
        cols += [T.StructField("load_ts", T.TimestampNTZType()),
                 T.StructField("src_file", T.StringType())]
        return T.StructType(cols)

    @property
    def line_schema(self) -> T.StructType:
        """The fields a CSV line of this feed binds to, all nullable strings."""
        return T.StructType([T.StructField(c, T.StringType()) for c in self.fields])


# The five feeds, their raw column order and their natural keys.
PATIENTS = Feed("patients", "patients_raw", "patients", "patient_id",
                ("patient_id", "name", "gender", "age", "city"))
DOCTORS = Feed("doctors", "doctors_raw", "doctors", "doctor_id",
               ("doctor_id", "doctor_name", "specialization"))
APPOINTMENTS = Feed("appointments", "appointments_raw", "appointments", "appointment_id",
                    ("appointment_id", "patient_id", "doctor_id", "appointment_date",
                     "status", "visit_type"))
BILLING = Feed("billing", "billing_raw", "billing", "billing_id",
               ("billing_id", "patient_id", "billing_date", "amount", "payment_method"))
MEDICAL = Feed("medical", "medical_raw", "medical_records", "record_id",
               ("record_id", "patient_id", "disease", "severity", "chronic_flag"))

FEEDS: dict[str, Feed] = {f.name: f for f in (PATIENTS, DOCTORS, APPOINTMENTS, BILLING, MEDICAL)}

VALIDATED_SCHEMAS: dict[str, T.StructType] = {
    "patients": T.StructType([
        T.StructField("patient_id", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()), T.StructField("age", T.LongType()),
        T.StructField("city", T.StringType()), T.StructField("load_ts", T.TimestampNTZType())]),
    "doctors": T.StructType([
        T.StructField("doctor_id", T.StringType()), T.StructField("doctor_name", T.StringType()),
        T.StructField("specialization", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType())]),
    "appointments": T.StructType([
        T.StructField("appointment_id", T.StringType()), T.StructField("patient_id", T.StringType()),
        T.StructField("doctor_id", T.StringType()), T.StructField("appointment_date", T.DateType()),
        T.StructField("status", T.StringType()), T.StructField("visit_type", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType())]),
    "billing": T.StructType([
        T.StructField("billing_id", T.StringType()), T.StructField("patient_id", T.StringType()),
        T.StructField("billing_date", T.DateType()), T.StructField("amount", T.DoubleType()),
        T.StructField("load_ts", T.TimestampNTZType())]),
    "medical_records": T.StructType([
        T.StructField("record_id", T.StringType()), T.StructField("patient_id", T.StringType()),
        T.StructField("disease", T.StringType()), T.StructField("severity", T.StringType()),
        T.StructField("chronic_flag", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType())]),
}

LANDED_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("landed_ts", T.TimestampNTZType())])

CONSUMED_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("batch_id", T.LongType()), T.StructField("consumed_ts", T.TimestampNTZType())])
