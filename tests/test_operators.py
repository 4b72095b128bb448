"""Operators on hand-made rows, checked against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from erpflow.functions.rules import fill_by_lookup, fill_by_prefix_rules
from erpflow.operators.allocation import allocate_quantities
from erpflow.operators.incremental import (delete_where, replace_by_key, replace_by_key_distinct,
                                           replace_by_key_single, replace_month)
from erpflow.operators.joins import any_key_join
from erpflow.operators.reshape import top_per_group
from erpflow.operators.scan import running_total
from erpflow.plans.purchasing import purchase_lines_a
from erpflow.plans.receiving import receiving_ledger, transactions_at
from erpflow.sources.tables import Tables

from builders import table


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def matched_pairs(moves):
    return moves.filter("matched IS NOT NULL").select(F.col("receipt.tid").alias("r_tid"), F.col("issue.tid").alias("o_tid"), "matched")


# ------------------------------------------------------------- merges
def test_replace_by_key_replaces_whole_groups_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "d")], "k int, v string")
    batch = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    once = replace_by_key(target, batch, ["k"])
    assert bag(once) == Counter({(2, "d"): 1, (1, "x"): 1, (1, "y"): 1})
    assert bag(replace_by_key(once, batch, ["k"])) == bag(once)


def test_replace_by_key_empty_batch_and_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (None, "n")], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    assert bag(replace_by_key(target, empty, ["k"])) == bag(target)
    nulls = spark.createDataFrame([(None, "n")], "k int, v string")
    twice = replace_by_key(target, nulls, ["k"])
    assert bag(twice)[(None, "n")] == 2
    assert bag(replace_by_key(target, nulls, ["k"], skip_loaded_null_keys=True))[(None, "n")] == 1
    assert bag(replace_by_key(target, nulls, ["k"], null_safe=True))[(None, "n")] == 1


def test_replace_variants(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    dup = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    assert bag(replace_by_key_distinct(target, dup, ["k"])) == Counter({(1, "x"): 1})
    two = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    assert bag(replace_by_key_single(target, two, ["k"], [F.col("v").desc()])) == Counter({(1, "y"): 1})
    months = spark.createDataFrame([("2021-01", "i1"), ("2021-02", "i1"), ("2021-02", "i2")], "m string, item string")
    feb = spark.createDataFrame([("2021-02", "i1")], "m string, item string")
    assert bag(replace_month(months, feb, "m")) == Counter({("2021-01", "i1"): 1, ("2021-02", "i1"): 1})


def test_delete_where_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([("X",), ("Y",), (None,)], "acct string")
    once = delete_where(df, F.col("acct") == "X")
    assert sorted(bag(once), key=str) == sorted([("Y",), (None,)], key=str)
    assert bag(delete_where(once, F.col("acct") == "X")) == bag(once)


# ------------------------------------------------------------- top-k, rules, joins
def test_top_per_group_matches_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.choice([None, "x", "y", "z"]), Decimal(rng.randint(0, 5))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, c string, s decimal(10,0)")
    got = top_per_group(df, ["g"], [("s", True, True), ("c", False, True)], ["c", "s"])
    w = Window.partitionBy("g").orderBy(F.col("s").desc(), F.col("c").asc_nulls_last())
    want = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select("g", "c", "s")
    assert bag(got) == bag(want)


def test_prefix_rules_first_applicable_wins(spark):
    # Made-up rules and SKUs for the test.
    rows = spark.createDataFrame([("A", "ABC1", None), ("A", "ABX9", "Known"), ("B", "ABC1", None),
                                  ("A", "ZZZ", None)], "company string, prod_num string, vendor_name string")
    rules = spark.createDataFrame([(1, "AB", None, "Ab Vendor", False), (2, "ABC", None, "Abc Vendor", False),
                                   (3, "ABX", "A", "Forced", True), (0, "ABC", "B", "B Vendor", False)],
                                  "priority long, prefix string, company string, vendor_name string, overwrite boolean")
    got = {(r.company, r.prod_num): r.vendor_name for r in fill_by_prefix_rules(rows, rules).collect()}
    assert got == {("A", "ABC1"): "Ab Vendor", ("A", "ABX9"): "Forced", ("B", "ABC1"): "B Vendor",
                   ("A", "ZZZ"): None}


def test_lookup_fills_missing_ids_with_smallest(spark):
    rows = spark.createDataFrame([("A", "V", None), ("A", "W", 9)], "company string, vendor_name string, vendor_id long")
    lookup = spark.createDataFrame([("A", "V", 5), ("A", "V", 3), ("A", "W", 1)],
                                   "company string, vendor_name string, vendor_id long")
    got = {r.vendor_name: r.vendor_id for r in fill_by_lookup(rows, lookup).collect()}
    assert got == {"V": 3, "W": 9}


def test_any_key_join_is_an_equi_join(spark):
    left = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "k1 long, k2 long")
    right = spark.createDataFrame([(10, "ten"), (2, "two")], "id long, name string")
    out = any_key_join(left, right, ["k1", "k2"], "id")
    assert {(r.k1, r.name) for r in out.collect()} == {(1, "ten"), (2, "two"), (3, None)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_any_key_join_keeps_every_match(spark):
    left = spark.createDataFrame([(10, None), (1, 2), (5, 5)], "k1 long, k2 long")
    right = spark.createDataFrame([(10, "ten"), (1, "one"), (2, "two"), (5, "five")], "id long, name string")
    got = sorted((r.k1, r.name) for r in any_key_join(left, right, ["k1", "k2"], "id").collect())
    assert got == [(1, "one"), (1, "two"), (5, "five"), (10, "ten")]


def test_planning_a_join_with_dimensions_starts_no_job(spark, small_root):
    tables, tracker = Tables(spark, small_root), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "plans only")
    try:
        purchase_lines_a(tables.po_line, tables.inv_mast, tables.locations)
        assert not tracker.getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


# ------------------------------------------------------------- running totals
def test_split_running_total_equals_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "cold"]), i, rng.randint(0, 30), rng.randint(-5, 9))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, day int, q long")
    order = [F.col("day").asc(), F.col("id").asc()]
    plain = running_total(df, ["g"], order, {"run": F.col("q")}, seq="seq")
    split = running_total(df, ["g"], order, {"run": F.col("q")}, seq="seq", split=F.col("day"))
    assert bag(plain.select("g", "id", "run", "seq")) == bag(split.select("g", "id", "run", "seq"))


# ------------------------------------------------------------- allocation
def _moves(spark, rows):
    return table(spark, "bin", [dict(location_id=1, location_name="L", bin="REC", inv_mast_uid=7, item_id="I",
                                     item_desc="d", po_number=None, **r) for r in rows],
                 schema="location_id bigint, location_name string, bin string, transaction_number bigint, "
                        "quantity decimal(19,4), date_created timestamp_ntz, inv_mast_uid bigint, item_id string, "
                        "item_desc string, po_number bigint")


def test_allocation_newest_first_hand_case(spark):
    # Receipts r1 = 5 then r2 = 10; issues o1 = 4 then o2 = 8.
    moves = _moves(spark, [
        dict(transaction_number=101, quantity=5, date_created="2021-01-01 00:00:00"),
        dict(transaction_number=102, quantity=10, date_created="2021-01-02 00:00:00"),
        dict(transaction_number=201, quantity=-4, date_created="2021-01-03 00:00:00"),
        dict(transaction_number=202, quantity=-8, date_created="2021-01-04 00:00:00"),
    ])
    ledger = receiving_ledger(moves, since="2020-01-01 00:00:00")
    outs = {(r.out_record_id, r.in_record_id, r.quantity) for r in ledger.filter("direction = 'OUT'").collect()}
    assert outs == {(202, 102, Decimal("-8")), (201, 102, Decimal("-2")), (201, 101, Decimal("-2"))}
    assert ledger.filter("direction = 'IN'").count() == 2


def test_allocation_unmatched_issues(spark):
    moves = _moves(spark, [dict(transaction_number=1, quantity=5, date_created="2021-01-01 00:00:00"),
                           dict(transaction_number=2, quantity=-8, date_created="2021-01-02 00:00:00")])
    newest = {(r.direction, r.in_record_id, r.quantity) for r in receiving_ledger(moves).collect()}
    assert newest == {("IN", 1, Decimal("5")), ("OUT", 1, Decimal("-5"))}
    oldest = {(r.direction, r.in_record_id, r.quantity)
              for r in receiving_ledger(moves, newest_first=False, keep_remainder=True).collect()}
    assert oldest == {("IN", 1, Decimal("5")), ("OUT", 1, Decimal("-5")), ("OUT", None, Decimal("-3"))}
    lonely = _moves(spark, [dict(transaction_number=3, quantity=-8, date_created="2021-01-02 00:00:00")])
    assert {(r.in_record_id, r.quantity) for r in receiving_ledger(lonely).collect()} == {(None, Decimal("-8"))}


def _unit_pairing(receipts, issues):
    """Brute force: hand out units one by one down both queues."""
    r_units = [rid for rid, q in receipts for _ in range(q)]
    o_units = [oid for oid, q in issues for _ in range(q)]
    out = Counter()
    for rid, oid in zip(r_units, o_units):
        out[(rid, oid)] += 1
    return out


def test_allocation_matches_unit_by_unit_pairing(spark):
    rng = random.Random(11)
    rows, expected = [], Counter()
    for g in range(40):
        n_r, n_o = rng.randint(0, 6), rng.randint(0, 6)
        rec = [(g * 100 + i, rng.randint(1, 9)) for i in range(n_r)]
        iss = [(g * 100 + 50 + i, rng.randint(1, 9)) for i in range(n_o)]
        for tid, q in rec:
            rows.append((g, tid, Decimal(q)))
        for tid, q in iss:
            rows.append((g, tid, Decimal(-q)))
        # newest first: larger transaction numbers are newer here
        expected += _unit_pairing(sorted(rec, reverse=True), sorted(iss, reverse=True))
    df = spark.createDataFrame(rows, "g long, tid long, quantity decimal(19,4)")
    matches = matched_pairs(allocate_quantities(df, ["g"], ["tid"], newest_first=True, split=F.col("tid") % 3 * 0, chunk=70_000))
    got = Counter()
    for r in matches.select("r_tid", "o_tid", "matched").collect():
        got[(r.r_tid, r.o_tid)] += int(r.matched)
    assert got == expected


def test_the_ledger_reads_its_queues_at_most_three_times(spark, root):
    plan = receiving_ledger(transactions_at(spark, root))._jdf.queryExecution().executedPlan().toString()
    assert 1 <= plan.count("FileScan parquet") <= 3


def test_allocation_splits_a_hot_group_correctly(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        q = rng.randint(1, 5) * (1 if rng.random() < 0.5 else -1)
        rows.append((1, i, i // 50, Decimal(q)))
    df = spark.createDataFrame(rows, "g long, tid long, day long, quantity decimal(19,4)")
    plain = matched_pairs(allocate_quantities(df, ["g"], ["tid"], newest_first=False))
    split = matched_pairs(allocate_quantities(df, ["g"], ["tid"], newest_first=False, split=F.col("day"), chunk=1_000_000))
    key = ["r_tid", "o_tid", "matched"]
    assert bag(plain.select(*key)) == bag(split.select(*key))
    per = defaultdict(int)
    for r in split.select(*key).collect():
        per["m"] += int(r.matched)
    received = sum(q for *_, q in rows if q > 0)
    issued = -sum(q for *_, q in rows if q < 0)
    assert per["m"] == min(received, issued)


def test_prefix_rules_one_pass_matches_the_distinct_form(spark):
    # Made-up rules and SKUs for the test.
    rows = spark.createDataFrame([("A", "ABC1", None, 1), ("A", "ABX9", "Known", 2), ("B", "ABC1", None, 3),
                                  ("A", "ZZZ", None, 4), ("B", "", None, 5)],
                                 "company string, prod_num string, vendor_name string, n int")
    rules = spark.createDataFrame([(1, "AB", None, "Ab Vendor", False), (2, "ABC", None, "Abc Vendor", False),
                                   (3, "ABX", "A", "Forced", True), (0, "ABC", "B", "B Vendor", False)],
                                  "priority long, prefix string, company string, vendor_name string, overwrite boolean")
    one_pass = fill_by_prefix_rules(rows, rules, row_key=["company", "prod_num"])
    assert one_pass.columns == rows.columns
    assert bag(one_pass) == bag(fill_by_prefix_rules(rows, rules))


def test_hot_group_is_spread_over_tasks(spark):
    # One group holds every row; its day chunks must not all land in one partition.
    df = spark.range(4000).select(F.lit("hot").alias("g"), F.col("id"), (F.col("id") % 50).alias("day"),
                                  F.lit(1).cast("long").alias("q"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = running_total(df, ["g"], [F.col("day").asc(), F.col("id").asc()], {"run": F.col("q")},
                            seq="seq", split=F.col("day"), null_safe=False)
        parts = out.select(F.spark_partition_id().alias("p")).distinct().count()
        last = out.orderBy(F.col("seq").desc()).first()
    finally:
        spark.conf.set(key, before)
    assert parts > 1
    assert (last.seq, last.run) == (4000, 4000)


def test_top_per_group_combines_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").cast("decimal(10,0)").alias("s"))
    plan = top_per_group(df, ["g"], [("s", True, True)], ["s"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan
