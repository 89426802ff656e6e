"""Every stage of the corpus pipeline on small tables with odd rows."""

import random

import pytest

import corpus_pipeline
from cabflow.llm import language

DOCS = "doc_id long, text string, lang string, source string, n_chars long, lines_dropped string"


def sentence(seed: int, n: int = 60) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(1, sentence(99, 20)), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    a, b, c = sentence(1), sentence(2), sentence(3)
    rows = [(1, a), (2, b), (2, b), (3, c), (3, a), (4, a), (None, sentence(4)), (5, None), (6, ""), (7, f"{sentence(5)} {sentence(99, 20)}")]
    return spark.createDataFrame([(i, t, "en", None if i == 1 else f"s{i}", len(t or ""), "x") for i, t in rows], DOCS)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, docs, data_dir, name, stage):
    result = stage(spark, docs, data_dir)
    assert result.count() > 0
    assert stage(spark, docs.limit(0), data_dir).count() == 0
    if name != "packing":
        assert result.columns == docs.columns and set(result.toPandas().lines_dropped) == {"x"}


def test_one_document_of_each_group_stays(spark, docs, data_dir):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, data_dir).collect()
    texts = [r.text for r in kept if r.text]
    assert sorted(texts) == sorted({r.text for r in docs.collect() if r.text})
    assert [r.doc_id for r in kept if r.text == sentence(1)] == [1]


def test_leaks_go_and_clean_documents_stay(spark, docs, data_dir):
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir).collect()
    assert len(kept) == docs.count() - 1 and 7 not in {r.doc_id for r in kept}


def test_all_stages_in_a_row(spark, data_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "MIN_LANGUAGE_SCORE", 0.0)
    texts = [sentence(i) for i in range(30)] + [sentence(3), f"{sentence(7)} more", "12 !?"]
    spark.createDataFrame([(i, t, "en", f"s{i % 4}", len(t)) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{data_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, data_dir)
    assert {r.doc_id for r in packed.collect()} == set(range(30)) - {r.doc_id for r in language.identify_languages(
        spark.read.parquet(f"{data_dir}/documents.parquet")).where("lang_pred = 'und'").collect()}
