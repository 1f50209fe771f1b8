"""Properties of the request jobs on the delivered tables."""

from collections import Counter

from pyspark.sql import functions as F

from fleetwise.functions.kinds import AC, KINDS, ROTABLE
from fleetwise.operators import effectivity, events, requests
from fleetwise.operators.requests import distinct_pairs, validate
from fleetwise.sources.tables import load_tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_duplicated_and_repartitioned_requests_change_nothing(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    for kind in KINDS:
        reqs = t.requests(kind)
        noisy = reqs.unionByName(reqs).repartition(7, "request_id").orderBy(F.rand(3))
        assert bag(events.init_events(t, kind, noisy)) == bag(events.init_events(t, kind))
        assert bag(effectivity.map_effectivity(t, kind, noisy)) == bag(effectivity.map_effectivity(t, kind))


def test_valid_and_rejected_partition_the_distinct_pairs(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    for kind in KINDS:
        pairs = distinct_pairs(kind, t.requests(kind))
        v = validate(t, kind, pairs)
        valid, rejected = bag(v.valid), bag(v.rejected.drop("reason"))
        assert not set(valid) & set(rejected)
        assert valid + rejected == bag(pairs)
        assert max(valid.values()) == 1 and max(rejected.values()) == 1


def test_init_output_has_no_existing_event_and_no_repeats(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    new = events.init_events(t, ROTABLE)
    assert new.count() == new.distinct().count()
    clash = new.join(t.document_events(ROTABLE), ["asset_kind", "asset_id", "docno_i"], "left_semi")
    assert clash.count() == 0


def test_rebuilt_links_have_an_event_and_a_rule(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    links = effectivity.rebuild_mapping(t)
    assert links.count() == links.distinct().count() > 0
    assert links.join(t.document_events(), ["asset_kind", "asset_id", "docno_i"], "left_anti").count() == 0
    rules = t.effectivity.select("effectivity_id", "docno_i", "asset_kind")
    assert links.join(rules, ["effectivity_id", "docno_i", "asset_kind"], "left_anti").count() == 0


def test_single_pair_table_has_one_request(spark):
    df = requests.single_request(spark, AC, 3, 4)
    assert [(r.docno_i, r.aircraftno_i) for r in df.collect()] == [(3, 4)]
    assert df.columns == ["request_id", "docno_i", "aircraftno_i", "requested_at", "received_at",
                          "requested_by", "source", "note"]


def test_skew_aware_join_equals_plain_join(spark):
    from fleetwise.functions.joins import skew_aware_join

    # Made-up rows: key 1 holds most of the left side.
    left = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (None, 0)], "k long, v long")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d")], "k long, w string")
    want = bag(left.join(right, ["k"]))
    assert bag(skew_aware_join(left, right, ["k"], hot_rows=10)) == want
    assert bag(skew_aware_join(left, right, ["k"], hot_rows=1000)) == want
