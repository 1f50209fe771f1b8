"""Declared schemas of the maintenance tables.

Files are read with these schemas and never with inference; a file whose
columns or types differ fails the load (see ``tables.read_table``).
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


MAINTENANCE_DOCUMENT = _struct(
    ("docno_i", LongType()),
    ("doc_ref", StringType()),
    ("doc_kind", StringType()),
    ("title", StringType()),
    ("revision", IntegerType()),
    ("issued_at", TimestampType()),
    ("status", StringType()),
)

EFFECTIVITY = _struct(
    ("effectivity_id", LongType()),
    ("docno_i", LongType()),
    ("asset_kind", StringType()),
    ("type_code", StringType()),
    ("serial_from", LongType()),
    ("serial_to", LongType()),
    ("note", StringType()),
)

AIRCRAFT = _struct(
    ("aircraftno_i", LongType()),
    ("registration", StringType()),
    ("type_code", StringType()),
    ("serial_no", LongType()),
    ("operator_code", StringType()),
    ("delivered_at", TimestampType()),
    ("updated_at", TimestampType()),
)

COMPONENT = _struct(
    ("psn", LongType()),
    ("part_number", StringType()),
    ("type_code", StringType()),
    ("serial_no", LongType()),
    ("installed_on", LongType()),
    ("description", StringType()),
    ("updated_at", TimestampType()),
)

_REQUEST_TAIL = (
    ("requested_at", TimestampType()),
    ("received_at", TimestampType()),
    ("requested_by", StringType()),
    ("source", StringType()),
    ("note", StringType()),
)

AIRCRAFT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("docno_i", LongType()),
    ("aircraftno_i", LongType()),
    *_REQUEST_TAIL,
)

COMPONENT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("docno_i", LongType()),
    ("psn", LongType()),
    *_REQUEST_TAIL,
)

MAINTENANCE_EVENT = _struct(
    ("event_id", LongType()),
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("docno_i", LongType()),
    ("event_type", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
    ("created_by", StringType()),
)

EVENT_EFFECTIVITY_MAPPING = _struct(
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("docno_i", LongType()),
    ("effectivity_id", LongType()),
    ("mapped_at", TimestampType()),
    ("mapped_by", StringType()),
)

REJECTED_REQUESTS = _struct(
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("docno_i", LongType()),
    ("reason", StringType()),
)

DOCUMENT_REPLACEMENT = _struct(
    ("replacement_id", LongType()),
    ("docno_i", LongType()),
    ("replaced_by", LongType()),
    ("recorded_at", TimestampType()),
    ("recorded_by", StringType()),
)

# Per-batch partial counts of the streaming request monitor.
REQUEST_DAY_VOLUME = _struct(
    ("asset_kind", StringType()),
    ("day", DateType()),
    ("n_rows", LongType()),
    ("n_late", LongType()),
    ("n_new_pairs", LongType()),
)

# Distinct (kind, day, pair) seen by the streaming request monitor.
REQUEST_DAY_PAIRS = _struct(
    ("asset_kind", StringType()),
    ("day", DateType()),
    ("docno_i", LongType()),
    ("asset_id", LongType()),
)

# Work moved from superseded documents to those that replace them.
TRANSFERRED_WORK = _struct(
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("docno_i", LongType()),
    ("new_docno_i", LongType()),
    ("source", StringType()),
    ("had_event", BooleanType()),
    ("n_rules", LongType()),
)

# Distinct assets requested per document, kind and month, as mergeable sketches.
MONTHLY_ASSETS = _struct(
    ("docno_i", LongType()),
    ("asset_kind", StringType()),
    ("month", DateType()),
    ("sketch", BinaryType()),
)

# Valid requests seen by the monitor of request bursts.
SEEN_REQUESTS = _struct(
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("docno_i", LongType()),
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
)

# When requested pairs fall due, and the latest time at which any of their requests does.
# Batches are numbered.
REQUEST_TIMERS = _struct(
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("docno_i", LongType()),
    ("due_at", TimestampType()),
    ("last_due_at", TimestampType()),
    ("number", LongType()),
)

# Alerts of requests that waited too long for their event.
OVERDUE_REQUESTS = _struct(
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("docno_i", LongType()),
    ("due_at", TimestampType()),
)

# What the stored coverage report knows of each asset; the highest version counts.
COVERED_ASSET = _struct(
    ("asset_kind", StringType()),
    ("asset_id", LongType()),
    ("version", LongType()),
    ("known", BooleanType()),
    ("type_code", StringType()),
    ("serial_no", LongType()),
    ("event_docs", ArrayType(LongType())),
    ("link_docs", ArrayType(LongType())),
)

# By how much each update changed the counts of the stored coverage report.
COVERAGE_CHANGE = _struct(
    ("docno_i", LongType()),
    ("asset_kind", StringType()),
    ("covered", LongType()),
    ("with_event", LongType()),
    ("linked", LongType()),
)

# Nested records to hand over, in a folder for each operator.
AIRCRAFT_RECORD = _struct(
    ("operator", StringType()),
    ("aircraftno_i", LongType()),
    ("operator_code", StringType()),
    ("registration", StringType()),
    ("components", ArrayType(_struct(("psn", LongType()), ("part_number", StringType()), ("serial_no", LongType())))),
    ("events", ArrayType(_struct(
        ("event_id", LongType()),
        ("asset_kind", StringType()),
        ("asset_id", LongType()),
        ("docno_i", LongType()),
        ("doc_ref", StringType()),
        ("status", StringType()),
        ("created_at", TimestampType()),
    ))),
)

# Columns by which tables are divided into folders, if they have them.
FOLDER_COLUMNS = ("asset_kind", "operator")

# Table name -> declared schema, for every table the jobs read or write.
SCHEMAS = {
    "maintenance_document": MAINTENANCE_DOCUMENT,
    "effectivity": EFFECTIVITY,
    "aircraft": AIRCRAFT,
    "component": COMPONENT,
    "aircraft_requests": AIRCRAFT_REQUESTS,
    "component_requests": COMPONENT_REQUESTS,
    "maintenance_event": MAINTENANCE_EVENT,
    "event_effectivity_mapping": EVENT_EFFECTIVITY_MAPPING,
    "rejected_requests": REJECTED_REQUESTS,
    "document_replacement": DOCUMENT_REPLACEMENT,
    "request_day_volume": REQUEST_DAY_VOLUME,
    "request_day_pairs": REQUEST_DAY_PAIRS,
    "transferred_work": TRANSFERRED_WORK,
    "aircraft_record": AIRCRAFT_RECORD,
    "monthly_assets": MONTHLY_ASSETS,
    "seen_requests": SEEN_REQUESTS,
    "overdue_requests": OVERDUE_REQUESTS,
    "request_timers": REQUEST_TIMERS,
    "covered_asset": COVERED_ASSET,
    "coverage_change": COVERAGE_CHANGE,
}

# Key columns per table. Requests are keyed by request_id (equal ids are
# copies of one row); events by their natural key among DO rows.
KEYS = {
    "maintenance_document": ("docno_i",),
    "effectivity": ("effectivity_id",),
    "aircraft": ("aircraftno_i",),
    "component": ("psn",),
    "aircraft_requests": ("request_id",),
    "component_requests": ("request_id",),
    "maintenance_event": ("asset_kind", "asset_id", "docno_i"),
    "event_effectivity_mapping": ("asset_kind", "asset_id", "docno_i", "effectivity_id"),
}
