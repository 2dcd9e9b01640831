"""Keyed-table operators on hand-built cells and on generated ones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetspark.operators import keyed
from fleetspark.operators.sinks import to_cells

UTC = timezone.utc
T0 = datetime(2024, 4, 1, tzinfo=UTC)
SCHEMA = "row_key string, family string, qualifier string, value string, version_ts timestamp, seq bigint"


def _cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_value_filter_uses_newest_version_and_keeps_missing(spark):
    rows = [
        ("r1", "cf", "total", "2", T0, 0),
        ("r2", "cf", "total", "2", T0, 0),
        ("r2", "cf", "total", "3", T0 + timedelta(days=1), 0),
        ("r3", "cf", "fault_level2_name", "x", T0, 0),
    ]
    wide = keyed.cells_to_wide(_cells(spark, rows), ["total"])
    keep = {r.row_key for r in wide.filter(keyed.cell_equals("total", "2")).collect()}
    strict = {r.row_key for r in wide.filter(keyed.cell_equals("total", "2", keep_missing=False)).collect()}
    assert keep == {"r1", "r3"} and strict == {"r1"}


def test_values_compare_as_text_bytes(spark):
    rows = [("a", "cf", "v", "7497.5830", T0, 0), ("b", "cf", "v", "10", T0, 0),
            ("c", "cf", "v", "6", T0, 0), ("d", "cf", "v", "", T0, 0)]
    wide = keyed.cells_to_wide(_cells(spark, rows), ["v"])
    assert wide.filter(keyed.cell_equals("v", "7497.583", keep_missing=False)).count() == 0
    assert {r.row_key for r in wide.filter(keyed.cell_less_than("v", "2")).collect()} == {"b", "d"}


def test_qualifiers_listed_in_byte_order(spark):
    rows = [("1", "cf", "param2", "a", T0, 0), ("1", "cf", "param10", "b", T0, 0),
            ("1", "cf", "param10", "c", T0 + timedelta(1), 0), ("2", "cf", "z", "d", T0, 0)]
    listed = keyed.list_qualifiers(_cells(spark, rows), ["1", "missing"]).orderBy("pos").collect()
    assert [(r.row_key, r.pos, r.qualifier) for r in listed] == [("1", 0, "param10"), ("1", 1, "param2")]


def test_cells_round_trip_through_wide(spark):
    df = spark.createDataFrame([("k1", "a", None), ("k2", None, "7")], "k string, x string, y string")
    cells = to_cells(df, "k", ["x", "y"], T0)
    assert cells.count() == 2
    wide = keyed.cells_to_wide(cells, ["x", "y"]).orderBy("row_key").collect()
    assert [tuple(r) for r in wide] == [("k1", "a", None), ("k2", None, "7")]


cell_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c#1", "d"]), st.sampled_from(["cf", "meta"]),
              st.sampled_from(["total", "name"]), st.sampled_from(["1", "2", "", "x"]),
              st.integers(0, 4), st.integers(0, 2)),
    min_size=1, max_size=25)


def _materialise(rows):
    """One value per version key: rows equal in the five key columns are copies."""
    out = {}
    for key, fam, q, value, day, seq in rows:
        out.setdefault((key, fam, q, day, seq), value)
    return [(k[0], k[1], k[2], v, T0 + timedelta(days=k[3]), k[4]) for k, v in out.items()]


def _brute_latest(rows):
    best = {}
    for r in rows:
        cell = r[:3]
        if cell not in best or (r[4], r[5]) > (best[cell][4], best[cell][5]):
            best[cell] = r
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(cell_rows, st.integers(1, 5))
def test_latest_and_wide_match_brute_force(spark, rows, parts):
    rows = _materialise(rows)
    df = _cells(spark, rows + rows).repartition(parts)
    best = _brute_latest(rows)
    got = {tuple(r[:3]): tuple(r) for r in keyed.latest_cells(df).collect()}
    assert {c: (r[3], r[4].replace(tzinfo=None), r[5]) for c, r in best.items()} == \
        {c: (r[3], r[4].replace(tzinfo=None), r[5]) for c, r in got.items()}
    wide = {r.row_key: (r.total, r.name) for r in keyed.cells_to_wide(df, ["total", "name"]).collect()}
    keys = {r[0] for r in rows}
    assert set(wide) == keys
    for k in keys:
        want = tuple(best[(k, "cf", q)][3] if (k, "cf", q) in best else None for q in ("total", "name"))
        assert wide[k] == want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(cell_rows)
def test_changes_and_compaction_match_brute_force(spark, rows):
    rows = _materialise(rows)
    df = _cells(spark, rows + rows[:3])
    by_cell = {}
    for r in sorted(rows, key=lambda r: (r[4], r[5])):
        by_cell.setdefault(r[:3], []).append(r)
    want = set()
    for cell, versions in by_cell.items():
        prev = None
        for i, v in enumerate(versions):
            if i == 0 or v[3] != prev:
                want.add((*cell, v[4].replace(tzinfo=None), v[5], prev if i else None, v[3]))
            prev = v[3]
    got = {(r.row_key, r.family, r.qualifier, r.version_ts.replace(tzinfo=None), r.seq, r.old_value,
            r.new_value) for r in keyed.cell_value_changes(df).collect()}
    assert got == want
    retain = T0 + timedelta(days=2)
    compacted = keyed.compact_cells(df, retain)
    kept = {(r.row_key, r.family, r.qualifier, r.version_ts.replace(tzinfo=None), r.seq)
            for r in compacted.collect()}
    best = _brute_latest(rows)
    want_kept = {(*r[:3], r[4].replace(tzinfo=None), r[5]) for r in rows
                 if r[4] >= retain or best[r[:3]] == r}
    assert kept == want_kept
    assert {tuple(r) for r in keyed.latest_cells(compacted).collect()} == \
        {tuple(r) for r in keyed.latest_cells(df).collect()}
    assert keyed.count_row_keys(df).first().total == len({r[0] for r in rows})
    assert df.select(F.countDistinct("row_key")).first()[0] == len({r[0] for r in rows})


def test_clustered_rewrite_lets_prefix_scans_skip_row_groups(spark, scratch_dir):
    from fleetspark.operators.sinks import read_cells, replace_table

    # Cells made up for the test, keys spread over many prefixes.
    rows = [(f"K{i % 50:02d}#{i}", "cf", "total", str(i), T0, 0) for i in range(5000)]
    target = f"{scratch_dir}/clustered"
    version = replace_table(_cells(spark, rows).repartition(8), target, cluster_by_key=True, partitions=8)
    cells = read_cells(spark, version)
    files = sorted(cells.inputFiles())
    ranges = [spark.read.parquet(f).agg(F.min("row_key"), F.max("row_key")).first() for f in files]
    hits = [r for r in ranges if r[0] <= "K07#" and r[1] >= "K07"]
    assert len(hits) <= 2
    assert keyed.key_prefix_scan(cells, "K07").count() == 100


def test_broadcast_hint_only_below_the_proven_bound(spark):
    from fleetspark.operators.joins import broadcast_if_small

    small = spark.range(5)
    large = spark.range(50)
    hinted = str(broadcast_if_small(small, max_rows=10)._jdf.queryExecution().analyzed())
    plain = str(broadcast_if_small(large, max_rows=10)._jdf.queryExecution().analyzed())
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()
