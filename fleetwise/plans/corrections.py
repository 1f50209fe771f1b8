"""Jobs that correct faulty records in several tables.

Each orders its writes so that a run which stopped between two of them can be repeated: what
a later write needs to know is still there."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.applicability import applies_to, rule_columns
from fleetwise.functions.joins import bounded_broadcast
from fleetwise.functions.kinds import DOCUMENT_EVENT_TYPE, KINDS
from fleetwise.functions.stored import stored
from fleetwise.operators.audit import clean_type_code
from fleetwise.operators.effectivity import LINK, distinct_document_events, with_asset
from fleetwise.operators.requests import PAIR
from fleetwise.plans.jobs import WRITER, link_rows
from fleetwise.sources.store import TableStore
from fleetwise.sources.tables import Tables


def links_gained_by_clean_codes(t: Tables) -> DataFrame:
    """Links of DO events to rules that apply by the clean type codes, but not by the codes as
    written, and that aren't stored."""
    parts = []
    for k in KINDS:
        events = with_asset(t, k, distinct_document_events(t, k)).withColumn("written", F.col("type_code"))
        rules = rule_columns(t.rules(k)).withColumn("r_written", F.col("r_type_code"))
        events = events.withColumn("type_code", clean_type_code(F.col("type_code")))
        rules = rules.withColumn("r_type_code", clean_type_code(F.col("r_type_code")))
        # a rule without a type code applies either way
        gained = (F.col("docno_i") == F.col("r_docno_i")) & applies_to() & (F.col("r_written") != F.col("written"))
        parts.append(events.join(bounded_broadcast(rules), gained).select(*LINK))
    return reduce(DataFrame.unionByName, parts).distinct().join(t.event_effectivity_mapping, LINK, "left_anti")


def repair_type_codes(store: TableStore, by: str = WRITER) -> DataFrame:
    """Clean the type codes of assets and rules. Returns the links that this gains, which are
    appended before the codes that show them are rewritten."""
    tag = f"codes-{uuid.uuid4().hex}"
    store.append("event_effectivity_mapping", link_rows(links_gained_by_clean_codes(store.tables()), by), tag)
    for name in ("aircraft", "component", "effectivity"):
        clean = clean_type_code(F.col("type_code"))
        if not store.read(name).where(F.col("type_code") != clean).isEmpty():
            store.rewrite(name, lambda name=name, clean=clean: store.read(name).withColumn("type_code", clean))
    return store.read_batch("event_effectivity_mapping", tag).select(*LINK)


def withdraw_event_load(store: TableStore, p_created_by: str, p_from, p_to) -> DataFrame:
    """Remove the DO events that one user created in [p_from, p_to), but for those already
    done, and the links that this leaves without an event. Returns what was removed.

    The links go first: they are found by the events."""
    loaded = (
        (F.col("event_type") == DOCUMENT_EVENT_TYPE)
        & (F.col("created_by") == p_created_by)
        & (F.col("created_at") >= F.lit(p_from).cast("timestamp"))
        & (F.col("created_at") < F.lit(p_to).cast("timestamp"))
        & ~F.col("status").eqNullSafe("DONE")
    )
    wrong = F.coalesce(loaded, F.lit(False))
    events = store.read("maintenance_event")
    removed = stored(events.where(wrong).select("event_id", *PAIR))
    others = events.where(~wrong & (F.col("event_type") == DOCUMENT_EVENT_TYPE))
    bare = bounded_broadcast(stored(removed.select(*PAIR).distinct().join(others, PAIR, "left_anti")))
    links = stored(store.read("event_effectivity_mapping").join(bare, PAIR, "left_semi").select(*LINK).distinct())
    if not links.isEmpty():
        store.rewrite(
            "event_effectivity_mapping", lambda: store.read("event_effectivity_mapping").join(bare, PAIR, "left_anti")
        )
    if not removed.isEmpty():
        store.rewrite("maintenance_event", lambda: store.read("maintenance_event").where(~wrong))
    return removed.select(
        F.lit("maintenance_event").alias("target"), "event_id", *PAIR, F.lit(None).cast("long").alias("effectivity_id")
    ).unionByName(
        links.select(F.lit("event_effectivity_mapping").alias("target"), F.lit(None).cast("long").alias("event_id"), *LINK)
    )
