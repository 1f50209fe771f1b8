"""A hand-sized fleet covering null keys, null asset attributes, an inverted
range, repeated requests and equal aircraft and component numbers. The rows
are made up for the tests."""

from fleetwise.sources.schemas import SCHEMAS

ROWS = {
    "maintenance_document": ("docno_i", [(1,), (2,)]),
    "aircraft": (
        "aircraftno_i type_code serial_no",
        [(10, "A", 5), (11, "A", 20), (12, "B", 21), (13, None, None)],
    ),
    "component": ("psn type_code serial_no", [(10, "P", 5), (20, "Q", 50)]),
    "effectivity": (
        "effectivity_id docno_i asset_kind type_code serial_from serial_to",
        [
            (100, 1, "AC", "A", 5, 20),
            (101, 1, "AC", None, 20, None),
            (102, 1, "ROTABLE", "P", 5, None),
            (103, 2, "AC", None, None, None),
            (104, 2, "ROTABLE", "Q", 60, 40),
        ],
    ),
    "maintenance_event": ("event_id asset_kind asset_id docno_i event_type", [(1, "AC", 10, 1, "DO")]),
    "event_effectivity_mapping": ("asset_kind asset_id docno_i effectivity_id", [("AC", 10, 1, 100)]),
    "aircraft_requests": (
        "request_id docno_i aircraftno_i",
        [(1, 1, 10), (2, 1, 11), (3, 1, 11), (4, 1, 12), (5, 1, 13), (6, 2, 13), (7, 9, 10), (8, 1, 99), (9, None, 10)],
    ),
    "component_requests": ("request_id docno_i psn", [(1, 1, 10), (2, 2, 20), (3, 1, 11)]),
}

EXPECTED = {
    "init_aircraft_events": {("AC", 11, 1, "DO"), ("AC", 12, 1, "DO"), ("AC", 13, 1, "DO"), ("AC", 13, 2, "DO")},
    "init_component_events": {("ROTABLE", 10, 1, "DO"), ("ROTABLE", 20, 2, "DO")},
    "map_aircraft_effectivity": {("AC", 11, 1, 100), ("AC", 11, 1, 101), ("AC", 12, 1, 101), ("AC", 13, 2, 103)},
    "map_component_effectivity": {("ROTABLE", 10, 1, 102)},
    "rejected_requests": {
        ("AC", 10, None, "null_key"),
        ("AC", 10, 9, "unknown_document"),
        ("AC", 99, 1, "unknown_asset"),
        ("ROTABLE", 11, 1, "unknown_asset"),
    },
}


def frame(spark, name, cols, rows):
    """A DataFrame with the table's declared schema; unlisted columns null."""
    schema = SCHEMAS[name]
    names = cols.split()
    full = [tuple(r[names.index(f.name)] if f.name in names else None for f in schema.fields) for r in rows]
    if name == "maintenance_event":
        import datetime as dt

        at = schema.fieldNames().index("created_at")
        full = [r[:at] + (dt.datetime(2020, 1, 1),) + r[at + 1:] for r in full]
    return spark.createDataFrame(full, schema)


def write_seed(spark, root, rows=ROWS):
    for name, (cols, data) in rows.items():
        frame(spark, name, cols, data).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
