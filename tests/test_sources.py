"""Readers: JSON book files by region folder, and named views for SQL."""

import datetime as dt
import json
import os

from tradewind.plans.lookup import item_price_lookup
from tradewind.sources import views
from tradewind.sources.books import load_books, read_books


def _order(order_id, price, volume_total, issued="2025-01-17T08:30:00Z"):
    """A made-up order as it stands in a book file."""
    return {"duration": 30, "is_buy_order": False, "issued": issued, "location_id": 7001, "min_volume": 1,
            "order_id": order_id, "price": price, "range": "region", "system_id": 501, "type_id": 44,
            "volume_remain": 3, "volume_total": volume_total}


def test_only_whole_book_files_give_orders(spark, scratch_dir):
    big = json.dumps([_order(i, i / 4, 2) for i in range(1, 400)])
    # Made-up files: whole ones in odd layouts, and ones that are cut off, followed by text or no array.
    files = {1: [json.dumps([_order(2**40, 12.5, 9), _order(2, 1, 5)], indent=2), "[]", "[null, 7]"],
             2: [json.dumps([dict(reversed(_order(3, None, 9, issued="2025-02-30T00:00:00Z").items())), {}]), big[:9000], " "],
             3: [big + "x", json.dumps(_order(4, 1.0, 1)), "[{'order_id': 5}]", big + big, "null"]}
    for region, texts in files.items():
        os.makedirs(f"{scratch_dir}/books/region_id={region}")
        for i, text in enumerate(texts):
            with open(f"{scratch_dir}/books/region_id={region}/{i}.json", "w") as f:
                f.write(text)
    orders = load_books(spark, f"{scratch_dir}/books", f"{scratch_dir}/out")
    rows = sorted(((r.region_id, r.order_id, r.price, r.issued) for r in orders.collect()), key=str)
    at = dt.datetime(2025, 1, 17, 8, 30)
    assert rows == [(1, 2**40, 12.5, at), (1, 2, 1.0, at), (2, 3, None, None), (2, None, None, None)]
    _, rejected = read_books(spark, f"{scratch_dir}/books")
    names = {(r.region_id, os.path.basename(r.file)) for r in rejected.collect()}
    assert names == {(2, "1.json"), (2, "2.json"), *[(3, f"{i}.json") for i in range(5)]}


def test_lookup_leaves_the_callers_views_alone(spark, data_dir):
    spark.range(3).createOrReplaceTempView("market_orders")
    assert item_price_lookup(spark, os.path.join(data_dir, "sf0.001"), "").count() > 0
    assert spark.table("market_orders").count() == 3
    views.drop_views(spark, ["market_orders"])


def test_views_answer_parameterized_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = views.query(spark, root, "SELECT COUNT(*) AS n FROM price_history WHERE date BETWEEN :lo AND :hi",
                      lo=dt.date(2025, 1, 24), hi=dt.date(2025, 1, 31)).first().n
    direct = spark.read.parquet(os.path.join(root, "price_history.parquet")).filter(
        "date BETWEEN '2025-01-24' AND '2025-01-31'").count()
    assert got == direct
    views.drop_views(spark, ["price_history"])
    assert "price_history" not in [t.name for t in spark.catalog.listTables()]
