"""Properties over generated inputs: merges are idempotent, pivot cells add up to
the plain total, and allocation matches the smaller of received and issued."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erpflow.operators.allocation import allocate_quantities
from erpflow.operators.incremental import replace_by_key
from erpflow.plans.sales import sales_pivot_monthly

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keyed_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from("abc")), max_size=12)


@SETTINGS
@given(target=keyed_rows, batch=keyed_rows)
def test_replace_by_key_is_idempotent(spark, target, batch):
    t = spark.createDataFrame(target, "k int, v string")
    b = spark.createDataFrame(batch, "k int, v string")
    once = replace_by_key(t, b, ["k"], skip_loaded_null_keys=True)
    twice = replace_by_key(once, b, ["k"], skip_loaded_null_keys=True)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    batch_keys = {k for k, _ in batch if k is not None}
    assert all(r.k not in batch_keys or (r.k, r.v) in batch for r in once.collect())


lines = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["SKU-1", "SKU-2"]), st.integers(1, 6),
                           st.integers(1, 28), st.integers(-50, 500)), min_size=1, max_size=25)


@SETTINGS
@given(rows=lines)
def test_pivot_cells_add_up_to_the_plain_total(spark, rows):
    data = [(c, p, f"2021-{m:02d}-{d:02d} 00:00:00", Decimal(v), float(v)) for c, p, m, d, v in rows]
    sales = spark.createDataFrame(data, "company string, prod_num string, invoice_date string, "
                                        "extended_price decimal(19,4), qty_shipped double")
    sales = sales.withColumn("invoice_date", F.col("invoice_date").cast("timestamp_ntz"))
    totals = defaultdict(Decimal)
    for c, p, m, d, v in rows:
        totals[(c, p)] += Decimal(v)
    got = sales_pivot_monthly(sales).collect()
    assert {(r.company, r.prod_num) for r in got} == set(totals)
    for r in got:
        cells = sum((r[f"sales_2021_{m:02d}"] for m in range(1, 7)), Decimal(0))
        assert cells == totals[(r.company, r.prod_num)]


moves = st.lists(st.tuples(st.integers(0, 2), st.integers(-9, 9).filter(lambda q: q != 0)), min_size=1, max_size=30)


@SETTINGS
@given(rows=moves)
def test_allocation_matches_the_smaller_side(spark, rows):
    data = [(g, i, Decimal(q)) for i, (g, q) in enumerate(rows)]
    df = spark.createDataFrame(data, "g long, tid long, quantity decimal(19,4)")
    moves = allocate_quantities(df, ["g"], ["tid"], newest_first=True, split=F.col("tid") % 4 * 0, chunk=60_000)
    matches, issues = moves.filter("matched IS NOT NULL"), moves.filter("unmatched IS NOT NULL")
    matched = defaultdict(Decimal)
    for r in matches.select("g", "matched").collect():
        matched[r.g] += r.matched
    for g in {g for g, _ in rows}:
        received = sum(q for gg, q in rows if gg == g and q > 0)
        issued = -sum(q for gg, q in rows if gg == g and q < 0)
        assert matched[g] == min(received, issued)
    left = sum(r.unmatched for r in issues.select("unmatched").collect())
    total_issued = -sum(q for _, q in rows if q < 0)
    assert sum(matched.values()) + left == total_issued
