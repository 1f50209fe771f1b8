"""A stored ``document_coverage`` report, kept up to date from new rows alone.

For each asset the store keeps what the report needs: its type and serial number, and the
documents of its events and links. An update looks only at assets that new rows name. It
takes their old share out of the counts and adds the new one, so assets without new rows
are neither matched with rules nor shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.functions.applicability import parts_by_asset
from fleetwise.functions.joins import narrowed
from fleetwise.functions.kinds import KINDS
from fleetwise.functions.stored import stored
from fleetwise.operators.audit import COVERAGE, all_covering, by_asset, catalog_rules, coverage_counts
from fleetwise.operators.requests import PAIR
from fleetwise.sources.schemas import SCHEMAS
from fleetwise.sources.store import TableStore
from fleetwise.sources.tables import Tables

ASSET = ["asset_kind", "asset_id"]
REPORT = ["docno_i", "asset_kind"]


def _arrived(t: Tables) -> DataFrame:
    """What new rows say of each asset they name. Of several rows of one asset the one
    updated last counts."""
    assets = reduce(DataFrame.unionByName, [
        t.table(k.asset_table).select(
            F.lit(k.code).alias("asset_kind"), F.col(k.id_column).alias("asset_id"), F.struct("updated_at", "type_code", "serial_no").alias("row")
        )
        for k in KINDS
    ])
    assets = assets.groupBy(*ASSET).agg(F.max("row").alias("asset"))
    events = t.document_events().groupBy(*ASSET).agg(F.collect_set("docno_i").alias("new_events"))
    links = t.event_effectivity_mapping.groupBy(*ASSET).agg(F.collect_set("docno_i").alias("new_links"))
    return assets.join(events, ASSET, "full").join(links, ASSET, "full")


def update_coverage(store: TableStore, new: Tables, tag: str) -> None:
    """Bring the stored report up to date with the rows in ``new`` (its assets, events and
    links; documents and rules are whole). A batch named ``tag`` counts once: an update that
    stopped can be repeated."""
    if store.has_batch("covered_asset", tag):
        return
    arrived = stored(_arrived(new))
    held = narrowed(store.read("covered_asset"), arrived, ASSET)
    held = held.groupBy(*ASSET).agg(F.max_by(F.struct(*SCHEMAS["covered_asset"].fieldNames()[3:]), "version").alias("held"))
    none = F.array().cast("array<bigint>")

    def joined(old: str, more: str):
        return F.array_union(F.coalesce(F.col(f"held.{old}"), none), F.coalesce(F.col(more), none)).alias(old)

    now = [F.when(F.col("asset").isNotNull(), F.col(f"asset.{c}")).otherwise(F.col(f"held.{c}")).alias(c) for c in ("type_code", "serial_no")]
    known = F.col("asset").isNotNull() | F.coalesce("held.known", F.lit(False))
    both = stored(arrived.join(held, ASSET, "left").select(
        *ASSET, "held", F.struct(known.alias("known"), *now, joined("event_docs", "new_events"), joined("link_docs", "new_links")).alias("now")
    ))

    def counts(state: str, sign: int) -> DataFrame:
        assets = both.where(f"{state}.known").select(*ASSET, f"{state}.*")
        found = coverage_counts(new, by_asset(assets, parts_by_asset(assets, catalog_rules(new))))
        return found.select(*REPORT, *[(F.col(c) * sign).alias(c) for c in COVERAGE])

    change = counts("held", -1).unionByName(counts("now", 1)).groupBy(*REPORT).agg(*[F.sum(c).alias(c) for c in COVERAGE])
    store.append("coverage_change", change.where("covered != 0 or with_event != 0 or linked != 0"), tag)
    version = F.lit(len(store.state("covered_asset"))).alias("version")
    store.append("covered_asset", both.select(*ASSET, version, "now.*"), tag)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*REPORT).agg(*[F.sum(c).alias(c) for c in COVERAGE])


def stored_coverage(store: TableStore) -> DataFrame:
    """The stored report, as ``document_coverage`` would compute it."""
    return all_covering(store.tables(), _summed(store.read("coverage_change")))


def coverage_changed_by(store: TableStore, tag: str) -> DataFrame:
    """The counts that the latest batch, ``tag``, changed: as they are now and as they were."""
    by = _summed(store.read_batch("coverage_change", tag)).select(*REPORT, *[F.col(c).alias(f"by_{c}") for c in COVERAGE])
    old = [(F.col(c) - F.col(f"by_{c}")).alias(f"old_{c}") for c in COVERAGE]
    return stored_coverage(store).join(by, REPORT).select(*REPORT, *COVERAGE, *old)


DATES = {
    "aircraft": "updated_at", "component": "updated_at", "maintenance_event": "created_at",
    "event_effectivity_mapping": "mapped_at",
}


def rows_dated(t: Tables, first=None, after=None) -> Tables:
    """``t`` with the assets, events and links dated from ``first`` to before ``after``."""
    frames = {}
    for name, column in DATES.items():
        rows = t.table(name)
        if first is not None:
            rows = rows.where(F.col(column) >= F.lit(first).cast("timestamp"))
        if after is not None:
            rows = rows.where(F.col(column) < F.lit(after).cast("timestamp"))
        frames[name] = rows
    return t.with_tables(**frames)


def document_coverage_changes(store: TableStore, p_since) -> DataFrame:
    """Store the report over all rows dated before ``p_since``, bring it up to date with the
    later ones, and return what these changed."""
    t = store.tables()
    update_coverage(store, rows_dated(t, after=p_since), f"before-{p_since:%Y%m%d%H%M%S}")
    tag = f"since-{p_since:%Y%m%d%H%M%S}"
    update_coverage(store, rows_dated(t, first=p_since), tag)
    return coverage_changed_by(store, tag)
