"""Readers: type drift across files, JSON keys absent against null, source file names."""

from pyspark.sql import functions as F
from cabflow.sources.replies import keep_fields, product_records
from cabflow.sources.tables import union_by_name, with_source_file


def test_drifting_types_widen_or_fall_back_to_text(spark):
    a = spark.createDataFrame([(1,)], "fare bigint")
    b = spark.createDataFrame([(2.5,)], "fare double")
    c = spark.createDataFrame([("x",)], "fare string")
    d = spark.createDataFrame([(7,)], "other int")
    both = union_by_name([a, b])
    assert dict(both.dtypes)["fare"] == "double"
    mixed = union_by_name([a, b, c, d])
    assert dict(mixed.dtypes)["fare"] == "string"
    assert [r.fare for r in mixed.collect()] == ["1", "2.5", "x", None]


def test_names_match_case_insensitively(spark):
    a = spark.createDataFrame([(1,)], "PULocationID bigint")
    b = spark.createDataFrame([(2,)], "PUlocationID bigint")
    out = union_by_name([a, b])
    assert out.columns == ["PULocationID"] and out.count() == 2


def test_absent_key_and_json_null_differ(spark):
    # made-up replies: one product without a brand, one with brand null
    replies = spark.createDataFrame(
        [(1, "products", '{"products": [{"id": 1}, {"id": 2, "brand": null, "price": 12.5}]}')],
        "reply_id bigint, endpoint string, body string")
    got = [tuple(r) for r in keep_fields(product_records(replies), ["brand", "price"])
           .orderBy("position").collect()]
    assert got == [(1, 0, "N/A", "N/A"), (1, 1, None, "12.5")]


def test_source_file_name_without_gz(spark, tmp_path):
    path = tmp_path / "yellow_tripdata_2019-01.csv"
    path.write_text("a\n1\n")
    df = with_source_file(spark.read.option("header", True).csv(str(path)))
    assert df.select(F.col("filename")).first()[0] == "yellow_tripdata_2019-01.csv"
