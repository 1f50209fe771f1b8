"""More assets make more tasks, not larger ones."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from fleetwise.functions import applicability
from fleetwise.operators import audit
from fleetwise.plans import coverage
from fleetwise.sources.schemas import SCHEMAS
from fleetwise.sources.store import TableStore
from fleetwise.sources.tables import Tables

ASSETS, RULES, PART = 1000, 40, 4000


@pytest.fixture
def crowded(spark, monkeypatch):
    """A made-up fleet of components on one aircraft, to all of which every rule applies."""
    monkeypatch.setattr(applicability, "PART_PAIRS", PART)
    rows = {
        "maintenance_document": spark.range(RULES).select(F.col("id").alias("docno_i")),
        "effectivity": spark.range(RULES).select(
            F.col("id").alias("effectivity_id"), F.col("id").alias("docno_i"), F.lit("ROTABLE").alias("asset_kind")
        ),
        "aircraft": spark.range(1).select(F.col("id").alias("aircraftno_i")),
        "component": spark.range(ASSETS).select(F.col("id").alias("psn"), F.lit(0).alias("installed_on")),
        "maintenance_event": spark.range(0).select(F.col("id").alias("event_id")),
        "event_effectivity_mapping": spark.range(0).select(F.col("id").alias("asset_id")),
    }

    def whole(name, df):
        return df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]
        ])

    return Tables(**{name: whole(name, df) for name, df in rows.items()})


def explained(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def parts_of_assets(df):
    """Into how many parts the plan divides assets."""
    found = re.findall(r"hashpartitioning\([^,()]+, asset_id#\d+L, (\d+)\), REPARTITION_BY_NUM", explained(df))
    return min(map(int, found), default=0)


def test_document_coverage_divides_assets_by_their_pairs(crowded):
    found = audit.document_coverage(crowded)
    assert parts_of_assets(found) >= ASSETS * RULES // PART
    assert {tuple(r)[2:] for r in found.collect()} == {(ASSETS, 0, 0)}


def test_aircraft_document_status_divides_assets_by_their_pairs(crowded):
    found = audit.aircraft_document_status(crowded)
    assert parts_of_assets(found) >= ASSETS * RULES // PART
    assert {tuple(r)[2:] for r in found.collect()} == {(ASSETS, 0, 0, ASSETS)}


def test_missing_do_events_divides_assets_by_their_pairs(crowded):
    found = audit.missing_do_events(crowded)
    per_task = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert found.count() == ASSETS * RULES
    assert per_task < 2 * PART


def test_aircraft_work_package_divides_assets_by_their_pairs(crowded):
    found = audit.aircraft_work_package(crowded)
    assert parts_of_assets(found) >= ASSETS * RULES // PART
    assert {(r.n_components, len(r.psns)) for r in found.collect()} == {(ASSETS, ASSETS)}


def test_aircraft_work_package_groups_pairs_where_its_assets_are(crowded):
    component = crowded.component.withColumn("installed_on", F.col("psn") % 1)
    found = audit.aircraft_work_package(crowded.with_tables(component=component))
    exchanges = re.findall(r"Exchange hashpartitioning\(.*?\), (\w+)", explained(found))
    # the lists by aircraft and document, and what the plan divides before it: the assets
    assert exchanges[:2] == ["REPARTITION_BY_NUM"] * 2


def test_coverage_update_divides_assets_by_their_pairs(spark, crowded, monkeypatch, scratch):
    parts = []
    monkeypatch.setattr(coverage, "by_asset", lambda assets, n: parts.append(n) or audit.by_asset(assets, n))
    store = TableStore(spark, scratch)
    coverage.update_coverage(store, crowded, "first")
    assert max(parts) >= ASSETS * RULES // PART
    assert {r.covered for r in store.read("coverage_change").collect()} == {ASSETS}
