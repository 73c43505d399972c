"""The stored fact: a merge that fails leaves the table as it was, and a rerun changes nothing."""

import pytest

from storehouse.plans import fact_store
from storehouse.plans.refresh import refresh
from storehouse.sources.warehouse import Warehouse
from tests.compare import spark_rows
from tests.test_scenario import _bronze


def test_a_failed_merge_leaves_the_fact_as_it_was(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    before = spark_rows(refresh(wh, _bronze(spark, 1))["fct_sales"])
    broken = fact_store.read_fact(wh).selectExpr("* except (quantity)", "quantity + int(raise_error('lost')) as quantity")
    with pytest.raises(Exception, match="lost"):
        fact_store.merge_fact(wh, broken.union(broken))
    assert spark_rows(fact_store.read_fact(wh)) == before
    rows = spark_rows(refresh(wh, _bronze(spark, 2))["fct_sales"])
    assert len(rows) > len(before)
    assert spark_rows(refresh(wh, _bronze(spark, 2))["fct_sales"]) == rows


def test_a_merge_stores_only_the_lines_it_changes_or_adds(spark, tmp_path, monkeypatch):
    wh, anew, hashed = (Warehouse(spark, f"{tmp_path}/{name}") for name in ("added", "anew", "hashed"))
    for each in (wh, anew, hashed):
        refresh(each, _bronze(spark, 1))
    fact = fact_store.read_fact(wh)
    one = fact.limit(1).selectExpr("* except (quantity, customer_key)", "quantity + 5 as quantity", "-1L as customer_key")
    new = one.selectExpr("* except (order_item_id)", "'new' as order_item_id")
    delta = wh.write(one.unionByName(new).select(*fact.columns), "staging", "delta")
    for _ in range(2):
        merged = fact_store.merge_fact(wh, delta)
        newest = max(tmp_path.glob("added/gold/fct_sales/*"))
        assert spark.read.parquet(str(newest)).count() == 2
    changed = delta.where("order_item_id <> 'new'").first()
    was, now = (t.where(f"order_item_id = '{changed.order_item_id}'").collect() for t in (fact, merged))
    assert [(r.quantity, r.customer_key) for r in now] == [(was[0].quantity + 5, was[0].customer_key)]
    assert merged.count() == fact.count() + 1

    assert spark_rows(fact_store.merge_fact(anew, delta, most_replaced=0)) == spark_rows(merged)
    assert not max(tmp_path.glob("anew/gold/fct_sales/*")).name.endswith("added")
    monkeypatch.setattr(fact_store, "LOOKUP_ROWS", 0)
    assert spark_rows(fact_store.merge_fact(hashed, delta)) == spark_rows(merged)
