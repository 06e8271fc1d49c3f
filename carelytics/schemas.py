"""Declared types, keys, defaults and length limits of the care data.

Relational tables carry wall-clock timestamps (``timestamp_ntz``); document
collections carry UTC instants (``timestamp``). Ids are 64-bit integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

NTZ = TimestampNTZType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RELATIONAL_SCHEMAS: dict[str, StructType] = {
    "patient": _struct(
        ("patientid", LongType()),
        ("name", StringType()),
        ("age", IntegerType()),
        ("gender", StringType()),
        ("room_number", StringType()),
        ("admission_date", DateType()),
        ("medical_condition", StringType()),
        ("emergency_contact", StringType()),
        ("created_at", NTZ),
    ),
    "caregiver": _struct(
        ("caregiverid", LongType()),
        ("name", StringType()),
        ("department", StringType()),
        ("shift", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("created_at", NTZ),
    ),
    "medical_staff": _struct(
        ("staffid", LongType()),
        ("name", StringType()),
        ("specialization", StringType()),
        ("department", StringType()),
        ("license_number", StringType()),
        ("phone", StringType()),
        ("email", StringType()),
        ("created_at", NTZ),
    ),
    "wearabledevice": _struct(
        ("deviceid", LongType()),
        ("devicetype", StringType()),
        ("assignedpatientid", LongType()),
        ("batterylevel", IntegerType()),
        ("isactive", BooleanType()),
        ("lastsynctime", NTZ),
        ("created_at", NTZ),
    ),
    "healthrecord": _struct(
        ("recordid", LongType()),
        ("deviceid", LongType()),
        ("timestamp", NTZ),
        ("heartrate", IntegerType()),
        ("bloodpressure", StringType()),
        ("spo2", IntegerType()),
        ("stepcount", IntegerType()),
        ("temperature", DecimalType(4, 1)),
        ("notes", StringType()),
    ),
    "alert": _struct(
        ("alertid", LongType()),
        ("recordid", LongType()),
        ("alerttype", StringType()),
        ("alertstatus", StringType()),
        ("severity", StringType()),
        ("location", StringType()),
        ("timestamp", NTZ),
        ("recipientcaregiverid", LongType()),
        ("description", StringType()),
    ),
    "healththreshold": _struct(
        ("thresholdid", LongType()),
        ("patientid", LongType()),
        ("staffid", LongType()),
        ("metrictype", StringType()),
        ("minvalue", DecimalType(10, 2)),
        ("maxvalue", DecimalType(10, 2)),
        ("created_at", NTZ),
        ("updated_at", NTZ),
    ),
    "patientcaregiverjunction": _struct(
        ("junctionid", LongType()),
        ("patientid", LongType()),
        ("caregiverid", LongType()),
        ("assigned_date", DateType()),
        ("is_active", BooleanType()),
    ),
}

RELATIONAL_TABLES = tuple(RELATIONAL_SCHEMAS)

# Logs kept beside the database: who was handed which device, and who answered which alert.
CARE_LOG_SCHEMAS: dict[str, StructType] = {
    "deviceassignment": _struct(
        ("assignmentid", LongType()),
        ("deviceid", LongType()),
        ("patientid", LongType()),
        ("assigned_at", TimestampNTZType()),
    ),
    "alertresponse": _struct(
        ("responseid", LongType()),
        ("alertid", LongType()),
        ("caregiverid", LongType()),
        ("responded_at", TimestampNTZType()),
        ("channel", StringType()),
    ),
}

# Primary key of each relational table: always its first column.
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in RELATIONAL_SCHEMAS.items()}

# Columns the source declares NOT NULL, besides the primary keys.
REQUIRED_COLUMNS = {
    "patient": ("name", "age"),
    "caregiver": ("name",),
    "medical_staff": ("name",),
    "wearabledevice": ("devicetype",),
    "healthrecord": (),
    "alert": ("alerttype",),
    "healththreshold": ("metrictype",),
    "patientcaregiverjunction": (),
}

# Source length limits of text columns, in characters.
LENGTH_LIMITS = {
    "patient": {"name": 100, "gender": 10, "room_number": 20, "emergency_contact": 100},
    "caregiver": {"name": 100, "department": 50, "shift": 20, "phone": 20, "email": 100},
    "medical_staff": {
        "name": 100,
        "specialization": 50,
        "department": 50,
        "license_number": 50,
        "phone": 20,
        "email": 100,
    },
    "wearabledevice": {"devicetype": 50},
    "healthrecord": {"bloodpressure": 20},
    "alert": {"alerttype": 50, "alertstatus": 20, "severity": 20, "location": 100},
    "healththreshold": {"metrictype": 50},
    "patientcaregiverjunction": {},
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str


# The eight references between relational tables; a null reference passes.
FOREIGN_KEYS = (
    ForeignKey("wearabledevice", "assignedpatientid", "patient", "patientid"),
    ForeignKey("healthrecord", "deviceid", "wearabledevice", "deviceid"),
    ForeignKey("alert", "recordid", "healthrecord", "recordid"),
    ForeignKey("alert", "recipientcaregiverid", "caregiver", "caregiverid"),
    ForeignKey("healththreshold", "patientid", "patient", "patientid"),
    ForeignKey("healththreshold", "staffid", "medical_staff", "staffid"),
    ForeignKey("patientcaregiverjunction", "patientid", "patient", "patientid"),
    ForeignKey("patientcaregiverjunction", "caregiverid", "caregiver", "caregiverid"),
)

# Column defaults of the source database. "now" is the load instant and
# "today" its date; both come from the caller's as_of.
COLUMN_DEFAULTS = {
    "patient": {"created_at": "now"},
    "caregiver": {"created_at": "now"},
    "medical_staff": {"created_at": "now"},
    "wearabledevice": {"batterylevel": 100, "isactive": True, "lastsynctime": "now", "created_at": "now"},
    "healthrecord": {"timestamp": "now"},
    "alert": {"alertstatus": "Unread", "severity": "Medium", "timestamp": "now"},
    "healththreshold": {"created_at": "now", "updated_at": "now"},
    "patientcaregiverjunction": {"assigned_date": "today", "is_active": True},
}

# Document collections: stored as (oid, doc) with the document as JSON text.
# Each field has one type; instants arrive as {"$date": "...Z"}.
DOCUMENT_FIELDS: dict[str, tuple[tuple[str, object], ...]] = {
    "sensor_readings": (
        ("patient_id", LongType()),
        ("sensor_id", StringType()),
        ("timestamp", TimestampType()),
        ("heart_rate", IntegerType()),
        ("blood_pressure", StringType()),
        ("spo2", IntegerType()),
        ("temperature", DoubleType()),
        ("step_count", IntegerType()),
        ("location", StringType()),
    ),
    "device_status": (
        ("sensor_id", StringType()),
        ("patient_id", LongType()),
        ("timestamp", TimestampType()),
        ("battery_level", IntegerType()),
        ("is_active", BooleanType()),
        ("signal_strength", StringType()),
        ("last_sync", TimestampType()),
        ("firmware_version", StringType()),
    ),
    "alerts": (
        ("alert_id", StringType()),
        ("patient_id", LongType()),
        ("alert_type", StringType()),
        ("severity", StringType()),
        ("timestamp", TimestampType()),
        ("location", StringType()),
        ("description", StringType()),
        ("status", StringType()),
        ("caregiver_id", LongType()),
        ("resolved_at", TimestampType()),
    ),
    "audit_logs": (
        ("log_id", StringType()),
        ("user_id", StringType()),
        ("action", StringType()),
        ("timestamp", TimestampType()),
        ("patient_id", LongType()),
        ("details", StringType()),
        ("ip_address", StringType()),
        ("user_agent", StringType()),
    ),
}

# Keys whose presence is recorded, because an explicit null and an absent key
# mean different things to the analyses.
PRESENCE_FLAGS = {
    "sensor_readings": ("heart_rate", "blood_pressure"),
    "device_status": (),
    "alerts": (),
    "audit_logs": ("user_id",),
}

COLLECTIONS = tuple(DOCUMENT_FIELDS)

RAW_DOCUMENT_SCHEMA = _struct(("oid", StringType()), ("doc", StringType()))


def document_schema(collection: str) -> StructType:
    """Typed schema of a parsed collection: _id, its fields, then has_<key> flags."""
    fields = [StructField("_id", StringType(), True)]
    fields += [StructField(n, t, True) for n, t in DOCUMENT_FIELDS[collection]]
    fields += [StructField(f"has_{k}", BooleanType(), True) for k in PRESENCE_FLAGS[collection]]
    return StructType(fields)
