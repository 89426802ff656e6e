"""Retrieval against brute force: all-pairs cosine in numpy, substring search in Python."""

import numpy as np
import pandas as pd

from cabflow.jobs import retrieval as jobs
from cabflow.jobs import retrieval_sql
from cabflow.retrieval import embed, neighbours, passages, prompts
from cabflow.sinks.catalog import Warehouse
from expected import assert_same_bag, duck


def _brute_knn(ids, vecs, k):
    out = set()
    ok = [i for i, v in enumerate(vecs) if v is not None and len(v) and np.any(np.asarray(v) != 0)]
    m = np.array([np.asarray(vecs[i], dtype=np.float64) for i in ok])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    sims = m @ m.T
    for a, i in enumerate(ok):
        cands = sorted(((-sims[a, b], ids[j]) for b, j in enumerate(ok) if ids[j] != ids[i]))
        for rank, (neg, hit) in enumerate(cands[:k], start=1):
            out.add((ids[i], rank, hit, round(-neg, 9)))
    return out


def test_knn_matches_brute_force_across_blocks(spark, sf_mid):
    df = pd.read_parquet(f"{sf_mid}/embeddings.parquet")
    vectors = spark.read.parquet(f"{sf_mid}/embeddings.parquet")
    got = {(r.query_id, r.rank, r.hit_id, round(r.score, 9)) for r in
           neighbours.nearest_neighbours(vectors, 3, block_rows=37).collect()}
    assert got == _brute_knn(list(df.vec_id), list(df.embedding), 3)


def test_knn_odd_rows(spark):
    # made-up vectors: NULL, empty, all-zero, exact duplicates and a lone pair
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 1.0]), (5, None),
            (6, []), (7, [0.0, 0.0]), (8, [0.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in neighbours.nearest_neighbours(vectors, 2, block_rows=2)
           .orderBy("query_id", "rank").collect()]
    assert {r[0] for r in got} == {1, 2, 3, 4, 8}
    assert got[:2] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0)]
    assert [r for r in got if r[0] == 4][0][2] == 8


def test_prompts_match_python_substring_search(spark, sf_mid):
    questions = pd.read_parquet(f"{sf_mid}/benchmark.parquet")
    docs = pd.read_parquet(f"{sf_mid}/documents.parquet").sort_values("doc_id")
    system = jobs.SYSTEM_TEXT
    expected = {}
    for q in questions.itertuples():
        hits = [d for d in docs.itertuples() if q.text in d.text][:3]
        if hits:
            p = system + "\n\nContext:\n" + "\n---\n".join(h.text for h in hits) + "\n\nQuestion: " + q.text
        else:
            p = system + "\n\nQuestion: " + q.text
        expected[q.item_id] = (len(hits), p)
    got = {r.item_id: (r.hits, r.prompt) for r in jobs.run_build_prompts(spark, sf_mid).collect()}
    assert got == expected
    assert any(h for h, _ in expected.values())


def test_prompts_match_sql(spark, sf_mid):
    assert_same_bag(jobs.run_build_prompts(spark, sf_mid), duck(sf_mid, retrieval_sql.BUILD_PROMPTS_SQL))


def test_chunked_question_sets_give_the_same_hits(spark):
    # made-up texts; a tiny byte bound forces one scan per question chunk
    docs = spark.createDataFrame([(1, "abc def"), (2, "xyz abc"), (3, "def"), (4, "")],
                                 "doc_id long, text string")
    qs = spark.createDataFrame([(10, "abc"), (11, "def"), (12, "nope"), (13, "")],
                               "item_id long, text string")
    one = {tuple(r) for r in prompts.substring_hits(qs, docs, 2).collect()}
    many = {tuple(r) for r in prompts.substring_hits(qs, docs, 2, max_bytes=3).collect()}
    assert one == many == {(10, 1), (10, 2), (11, 1), (11, 3), (13, 1), (13, 2)}


def test_embeddings_are_deterministic_and_cover_every_document(spark, sf_small):
    first = {r.doc_id: r.embedding for r in jobs.run_embed_documents(spark, sf_small).collect()}
    again = embed.hashed_term_counts()(pd.Series(
        pd.read_parquet(f"{sf_small}/documents.parquet").set_index("doc_id").text))
    docs = pd.read_parquet(f"{sf_small}/documents.parquet")
    assert set(first) == set(docs.doc_id)
    for doc_id, vec in zip(docs.doc_id, again):
        assert np.allclose(first[doc_id], vec, atol=1e-6)


def test_passages_cover_the_text():
    texts = ["", "a", "word " * 999, "x" * 5000, "\n" * 1001, "é " * 500 + "y" * 1500 + " end", "a" * 1000, "b" * 999 + " c"]
    for text in texts:
        covered = 0
        for start, passage in passages.cut_text(text):
            assert text[start:start + len(passage)] == passage and 0 < len(passage) <= 1000 and start <= covered
            assert start + len(passage) > covered
            covered = start + len(passage)
        assert covered == len(text)


def test_questions_find_their_passages(spark, sf_small):
    docs, questions = (pd.read_parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "benchmark"))
    texts, wh = dict(zip(docs.doc_id, docs.text)), Warehouse.fresh(spark, "passages_test")
    stored = passages.store_passages(spark.read.parquet(f"{sf_small}/documents.parquet"), wh)
    places = {(q.item_id, doc): text.find(q.text) for q in questions.itertuples() for doc, text in texts.items()
              if isinstance(text, str) and q.text in text}
    # The same questions with every fifth word left out, in capitals.
    less = questions.assign(text=[" ".join(w for i, w in enumerate(t.split()) if i % 5 != 4).upper() for t in questions.text])
    for asked in (questions, less):
        got = passages.best_passages(spark.createDataFrame(asked), stored, at_once=7).toPandas()
        assert (got.groupby("item_id")["rank"].apply(sorted).apply(lambda r: r == [1, 2, 3])).all()
        assert not got.duplicated(["item_id", "passage"]).any() and got.item_id.nunique() == len(questions)
        ordered = got.sort_values(["item_id", "rank"])
        assert (ordered.groupby("item_id").score.diff().fillna(0) <= 0).all()
        length = dict(zip(questions.item_id, questions.text.str.len()))
        found = {r.item_id for r in got.itertuples() if (r.item_id, r.doc_id) in places
                 and r.passage_start < places[r.item_id, r.doc_id] + length[r.item_id]
                 and r.passage_start + len(r.passage) > places[r.item_id, r.doc_id]}
        assert len(found) >= 0.9 * len({item for item, _ in places})


def test_passage_search_equals_brute_force(spark):
    # made-up texts with copies, nulls and questions without words
    docs = [(1, "red apple pie"), (2, "Red apple pie!"), (3, "red apple pie"), (4, None), (5, ""), (6, "green tea"), (None, "apple")]
    asked = [(1, "RED APPLE"), (2, None), (3, "tea, green"), (4, "unknown"), (None, "tea")]
    wh = Warehouse.fresh(spark, "passages_test")
    stored = passages.store_passages(spark.createDataFrame(docs, "doc_id long, text string"), wh)
    assert stored.count() == 4
    got = passages.best_passages(spark.createDataFrame(asked, "item_id long, text string").repartition(3), stored, k=4)
    ranks = {}
    for row in got.orderBy("item_id", "rank").collect():
        ranks.setdefault(row.item_id, []).append((row.doc_id, row.score > 0))
    first = [(1, False), (2, False), (6, False)]
    assert ranks == {1: [(1, True), (2, True), (6, False)], 2: first, 3: [(6, True), (1, False), (2, False)], 4: first}
    assert passages.best_passages(spark.createDataFrame(asked, "item_id long, text string"), stored.limit(0)).count() == 0


def test_model_gets_texts_in_small_batches(spark):
    docs = spark.range(3000).coalesce(1).selectExpr("id as doc_id", "'made-up text' as text")

    def batch_size(texts):
        return pd.Series([[float(len(texts))]] * len(texts))

    stored = embed.embed_documents(docs, batch_size, Warehouse.fresh(spark, "small_batches"))
    assert stored.count() == 3000 and stored.selectExpr("max(embedding[0])").first()[0] <= 1000
