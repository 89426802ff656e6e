"""JSON reply jobs against a plain-Python reading of the same replies and against DuckDB."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from cabflow.jobs import replies as jobs
from cabflow.jobs import replies_sql
from cabflow.plans.prices import extend_price_history
from cabflow.sinks.catalog import Warehouse
from cabflow.sources.tables import read_table
from expected import assert_same_bag, duck


def _replies(sf_dir, endpoint):
    df = pd.read_parquet(f"{sf_dir}/api_replies.parquet")
    return df[df.endpoint == endpoint]


def _products(sf_dir):
    for rec in _replies(sf_dir, "products").itertuples():
        body = json.loads(rec.body, parse_float=Decimal)
        for pos, p in enumerate(body["products"]):
            yield rec.reply_id, pos, p


def _text(v):
    if v is None:
        return None
    return str(v) if not isinstance(v, str) else v


def test_products_flattened(spark, sf_mid):
    expected = set()
    for reply_id, pos, p in _products(sf_mid):
        price = p.get("price")
        price = float(price) if isinstance(price, (int, Decimal)) and not isinstance(price, bool) else None
        expected.add((reply_id, pos, p.get("id"), p.get("brand"), price))
    got = {tuple(r) for r in jobs.run_read_json_products(spark, sf_mid).collect()}
    assert got == expected


def test_projection_absent_vs_null(spark, sf_mid):
    expected = set()
    for reply_id, pos, p in _products(sf_mid):
        vals = tuple(_text(p[c]) if c in p else "N/A" for c in ("brand", "price"))
        expected.add((reply_id, pos) + vals)
    got = {tuple(r) for r in jobs.run_project_product_fields(spark, sf_mid).collect()}
    # numbers compare by value: the JSON text of 12.50 may be written 12.5
    norm = lambda rows: {(a, b, c, str(Decimal(d).normalize()) if d not in (None, "N/A") and
                          d.replace(".", "", 1).isdigit() else d) for a, b, c, d in rows}
    assert norm(got) == norm(expected)


def test_avg_price_exact_rounding(spark, sf_mid):
    sums = {}
    for _, _, p in _products(sf_mid):
        brand = p["brand"] if "brand" in p else "N/A"
        price = p.get("price")
        s = sums.setdefault(brand, [Decimal(0), 0])
        if isinstance(price, (int, Decimal)) and not isinstance(price, bool):
            s[0] += Decimal(price)
            s[1] += 1
    expected = {b: (float((s / n).quantize(Decimal("0.01"), ROUND_HALF_UP)) if n else None)
                for b, (s, n) in sums.items()}
    got = jobs.run_avg_price_by_brand(spark, sf_mid).collect()
    assert {r.brand: r.avg_price for r in got} == expected
    values = [r.avg_price for r in got if r.avg_price is not None]
    assert values == sorted(values, reverse=True)


def test_pull_count(spark, sf_mid):
    expected = set()
    for rec in _replies(sf_mid, "repository").itertuples():
        body = json.loads(rec.body)
        v = body["pull_count"] if "pull_count" in body else "Not available"
        expected.add((rec.reply_id, None if v is None else str(v)))
    got = {(r.reply_id, r.pull_count) for r in jobs.run_registry_pull_count(spark, sf_mid).collect()}
    assert got == expected


def test_rounding_tie_goes_away_from_zero(spark):
    from cabflow.sources.replies import avg_price_by_brand

    # made-up prices whose exact mean is a tie at the third decimal
    df = spark.createDataFrame([("b", "1.00"), ("b", "1.01"), ("c", "N/A"), (None, "2")],
                               "brand string, price string")
    got = {r.brand: r.avg_price for r in avg_price_by_brand(df).collect()}
    assert got == {"b": 1.01, "c": None, None: 2.0}


SQL_CASES = [
    (jobs.run_read_json_products, replies_sql.READ_JSON_PRODUCTS_SQL),
    (jobs.run_project_product_fields, replies_sql.PROJECT_PRODUCT_FIELDS_SQL),
    (jobs.run_avg_price_by_brand, replies_sql.AVG_PRICE_BY_BRAND_SQL),
    (jobs.run_registry_pull_count, replies_sql.REGISTRY_PULL_COUNT_SQL),
    (jobs.run_product_price_history, replies_sql.PRODUCT_PRICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_reply_job_matches_sql(spark, sf_mid, job, sql):
    assert_same_bag(job(spark, sf_mid), duck(sf_mid, sql))


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_reply_job_matches_sql_on_odd_rows(spark, sf_odd, job, sql):
    assert_same_bag(job(spark, sf_odd), duck(sf_odd, sql))


def test_price_history_takes_replies_in_any_order(spark, sf_small):
    replies, wh = read_table(spark, sf_small, "api_replies"), Warehouse.fresh(spark, "prices_test")
    for part in (2, 0, 1, 0):  # every third reply at a time, in mixed order, and some of them again
        wh = Warehouse(spark, wh.database, wh.root)
        got = extend_price_history(replies.where(f"reply_id % 3 = {part}"), wh)
    assert_same_bag(got, duck(sf_small, replies_sql.PRODUCT_PRICE_HISTORY_SQL))


def test_late_page_splits_a_period(spark):
    # made-up pages of one product, by hour
    def page(number, hour, price):
        return (number, "products", dt.datetime(2024, 5, 1, hour), json.dumps({"products": [{"id": 7, "price": price}, {"id": 8}]}))

    wh, schema = Warehouse.fresh(spark, "prices_test"), "reply_id long, endpoint string, fetched_at timestamp_ntz, body string"
    history = lambda *pages: [(r.price, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in
                              extend_price_history(spark.createDataFrame(list(pages), schema), wh).orderBy("valid_from").collect()]
    assert history(page(1, 1, 13), page(2, 5, 13.0), page(3, 9, 15)) == [(13, 1, 9), (15, 9, None)]
    assert history(page(4, 3, 15)) == [(13, 1, 3), (15, 3, 5), (13, 5, 9), (15, 9, None)]
    assert history(page(5, 5, 15)) == [(13, 1, 3), (15, 3, None)]
