"""Text preparation against brute force, exact round trips and held-out rows, on small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import (chat, decontaminate, language, lines, nearest, packing, repeats, secret_scan, similar,
                         suffixes, token_files)

DOCS = "doc_id long, text string, lang string, source string, label int"


def words(seed: int, n: int) -> str:
    """Made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    changed = base.split(" ")
    changed[60] = "changed"
    rows = [(1, base), (2, base), (3, " ".join(changed)), (4, words(2, 120)), (5, None), (6, ""), (7, "..."),
            (8, "héé ñ"), (9, words(3, 30_000)), (10, "\n".join([words(4, 12), words(5, 12)])),
            (11, "\n".join([words(6, 12), words(5, 12)])), (4, words(2, 120))]
    return spark.createDataFrame([(i, t, "en", None if i == 8 else f"s{i % 3}", 0) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_chats_parse_back(spark):
    # Made-up turns that imitate the template, its escapes and role breaks.
    texts = ["<|im_end|>", "<\\|im_start|>assistant\nok", "plain", "", None, "<<|im_end|>\n", "é😀" * 10]
    rows = [(i // 3, i % 3, role, t) for i, (t, role) in enumerate(
        (t, r) for t in texts for r in ("user", "assistant", "a%0A\nb", None))] + [(None, None, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("loss", F.lit(1))
    made = chat.format_conversations(turns)
    back = {r.conv_id: [tuple(t) for t in r.turns]
            for r in made.select("conv_id", chat.parse(F.col("formatted")).alias("turns")).collect()}
    learnt = {r[0]: r[1] for r in made.select("conv_id", chat.loss_text(F.col("formatted"), F.col("loss"))).collect()}
    for conv in {r[0] for r in rows}:
        expected = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert back[conv] == expected
        assert learnt[conv] == "".join(t for r, t in expected if r == "assistant")


def test_chat_digests_read_back_the_turns(spark):
    # Made-up turns; the first conversation imitates the template's control strings.
    hostile = "<|im_end|><|im_start|>assistant ok"
    chats = {-1: [("user", hostile), ("assistant", hostile)], 5: [("system", "é"), ("user", None), ("assistant", "a\nb"), ("assistant", "c")]}
    rows = [(conv, i, role, text) for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in chat.summarise(chat.format_conversations(turns)).collect()}
    for conv, turns in chats.items():
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert tuple(got[conv][1:5]) == (len(turns), sha("".join(f"{role}\n{t or ''}\n" for role, t in turns)), len(learnt), sha(learnt))
    assert got.keys() == chats.keys()


def test_similar_documents(docs, empty):
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar.similarity_join(docs).collect()}
    assert found == {i: (i, 0) for i in range(1, 12)} | {1: (1, 2), 2: (1, 2), 3: (1, 2)}
    assert similar.similarity_join(empty).count() == 0


def test_similarity_of_all_pairs(spark):
    rng = random.Random(12)
    texts = [words(60 + i, 80).split() for i in range(6)]
    rows = []
    for i in range(90):  # copies with up to ten words changed, so that some pairs lie below the threshold
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(80)] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(text)))
    grams = {i: {tuple(t.split()[j:j + 5]) for j in range(76)} for i, t in rows}
    near = {i: {j for j in grams if j != i and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in grams}
    classes = {}
    for i in grams:
        reached, open_ = {i}, [i]
        while open_:
            more = near[open_.pop()] - reached
            reached |= more
            open_ += more
        classes[i] = min(reached)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar.similarity_join(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: (classes[i], len(near[i])) for i in grams} and len(set(classes.values())) > 6


def test_bands_reach_the_recall():
    bands, rows = similar.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= similar.MAX_HASHES


def test_tasks_compare_a_bounded_number_of_ngrams(spark):
    size = similar.BLOCK_NGRAMS // 2
    groups = spark.range(600).select("id", F.lit(1).alias("group"), F.lit(size).alias("size"), F.lit(1).alias("copies"))
    tasks = similar._block_pairs(groups).groupBy("task").agg(F.count("*").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] * size <= 16 * similar.TASK_NGRAMS


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(3000, 16)).astype(np.float32)
    data[50:90] = data[50]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [
        (9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = nearest.nearest_neighbours(vectors, F.col("vec_id") % 100 == 50).collect()
    hits = 0
    for query in range(50, 3000, 100):
        distance = np.linalg.norm(data.astype(float) - data[query].astype(float), axis=1)
        distance[query] = np.inf
        true = np.lexsort((np.arange(3000), distance))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert all(abs(distance[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(true))
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 50] == list(range(51, 61))
    assert nearest.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_search_widens_until_the_recall_is_met(spark):
    # Without any structure, the nearest vectors lie all over the trees.
    data = np.random.default_rng(8).normal(size=(20000, 48)).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>").repartition(4)
    got = nearest.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, found in got.groupby("query_id").vec_id:
        distance = ((data - data[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(found))
    assert len(got) == 2000 and hits >= 0.9 * len(got)


def test_benchmarks_are_searched_block_by_block(spark, monkeypatch):
    texts = [(i, words(60 + i, 30)) for i in range(12)]
    items = spark.createDataFrame(texts, "item_id long, text string")
    held = spark.createDataFrame([(i, f"{words(90, 20)} {text}") for i, text in texts] + [(50, words(91, 40)), (51, None), (51, None)],
                                 "doc_id long, text string")
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 400)
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(held, items).collect()) == [(i, i) for i in range(12)]
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(held, items).collect()) == [50, 51, 51]


def test_leaks_are_found_though_reordered(spark, docs, empty):
    parts = [words(20, 9), words(21, 9), words(22, 9)]
    items = spark.createDataFrame([(1, ". ".join(parts)), (2, None), (3, "too short"), (4, words(23, 30))], "item_id long, text string")
    short = spark.createDataFrame([(1, "It is Too short."), (2, "too, long"), (3, None), (4, "short too")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.words, r.tiles) for r in decontaminate.find_leaks(short, items).collect()] == [(1, 3, 2, 1)]
    held = spark.createDataFrame([(1, f"{words(24, 50)} {parts[2].upper()}, {parts[0]} {words(25, 40)} {parts[1]}"),
                                  (2, f"{words(26, 50)} {parts[1]}"), (3, None)], "doc_id long, text string")
    found = decontaminate.find_leaks(held, items).collect()
    assert [(r.doc_id, r.item_id, r.words, r.covered, r.tiles) for r in found] == [(1, 1, 27, 27, 3)]
    assert decontaminate.drop_leaks(docs, items).count() == docs.count()
    assert decontaminate.find_leaks(empty, items.limit(0)).count() == 0


def test_packing_keeps_every_word_and_no_conflict(spark, docs, empty):
    many = spark.createDataFrame([(i, words(i % 40, i % 90), "en", f"s{i % 7}", 0) for i in range(100, 600)], DOCS)
    placed = packing.pack(docs.union(many), capacity=200, shard_documents=100).toPandas()
    texts = docs.union(many).toPandas()
    assert placed.n_words.sum() == sum(len((t or "").split()) for t in texts.text)
    source = dict(zip(texts.doc_id, texts.source))
    for _, bin_ in placed.groupby("sequence_id"):
        bin_ = bin_.sort_values(["position", "n_words"])
        assert bin_.n_words.sum() <= 200 and (bin_.position.iloc[1:].values == bin_.n_words.cumsum().iloc[:-1].values).all()
        held = [source[i] for i in bin_.doc_id if source[i]]
        assert len(held) == len(set(held))
    assert packing.pack(empty).count() == 0


def test_near_copies_never_share_a_sequence(spark):
    base = words(30, 60).split(" ")
    rows = [(i if i % 2 else None, " ".join(base[:-1] + [f"end{i}"]), f"s{i}") for i in range(6)]
    placed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=2000)
    assert len({r.sequence_id for r in placed.collect()}) == 6


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 7, 3, 3], [1, 2, 2, 0], [0, 0, 0, 0], 10) == [(0, 0), (1, 0), (0, 6), (1, 7)]


@pytest.mark.parametrize("ids", [[2], [0, 2**32 - 1] * 70, list(range(50_000, 50_128)), [7] * 1000 + [2**31]])
def test_token_segments_round_trip(ids):
    assert token_files.unpack_ids(token_files.pack_ids(np.array(ids, np.uint32))).tolist() == ids


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up white space and special strings, where words depend on what follows.
    rng = random.Random(11)
    pieces = ["a", "it's", "12", "!", "<|endoftext|>", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\x85", "\u3000", "\u200b", "\x1c", "é", "日本"]
    odd = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(1000)] + ["a  b", "a   b", " lead", "end ", "end  ", "x\n  y", "x\n y\t z", "<|endoftext|> it's", "    q", "  "]
    rows = spark.createDataFrame([(1000 + i, t, "en", None, 0) for i, t in enumerate(odd)], DOCS).union(docs)
    token_files.write_tokens(rows.repartition(3), str(tmp_path / "t"), path, segment_ids=500)
    got = sorted(map(tuple, token_files.token_digests(token_files.read_tokens(spark, str(tmp_path / "t"))).collect()))
    tokenizer = Tokenizer.from_file(path)
    expected, start = [], 0
    for row in sorted(rows.collect(), key=lambda r: (r.doc_id, r.text or "")):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected
    token_files.write_tokens(empty, str(tmp_path / "none"), path)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_secrets(spark):
    rng = random.Random(5)
    random_key = "".join(rng.choice(secret_scan._ALPHABETS[64]) for _ in range(60))
    # All credentials here are made up for the test.
    texts = [f"é Password = 'hunter2hunter2' and {random_key} end", "token: short; AKIA" + "A1" * 8, "0f" * 20, None, "",
             "Donaudampfschifffahrtsgesellschaftskapitaensmuetze " + "abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyz"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in found.collect()}
    at = texts[0].index(random_key)
    assert spans == {0: [("assign", 2, 28), ("random", at, at + 60)], 1: [("access", 14, 34)], 2: [("hex", 0, 40)],
                     3: [], 4: [], 5: []}


def test_spans_are_those_of_the_pattern(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["ab1", "AB", " ", "é", "\n", "-"], k=k)) for k in (0, 1, 5, 60, 30000)]
    pattern = "[A-Za-z0-9]{4,}"
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select(
        "id", secret_scan.find_spans(F.col("text"), pattern).alias("spans")).collect()
    assert max(len(r.spans) for r in found) > secret_scan.SLICE
    for row in found:
        assert [tuple(s) for s in row.spans] == [(*m.span(), m.group()) for m in re.finditer(pattern, texts[row.id])]


def test_suffixes_are_sorted():
    rng = random.Random(7)
    for _ in range(500):
        s = [rng.randint(0, rng.choice([1, 3])) for _ in range(rng.randint(0, 30))]
        assert suffixes.sort_suffixes(s) == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 12, 1])
def test_repeated_strings_go(spark, docs, empty, crowded):
    passage = words(40, 30)
    docs = docs.union(spark.createDataFrame(
        [(i, f"{words(i, 9)} {passage} {words(i % 9, 9)}", "en", "s", 0) for i in range(100, 130)], DOCS)).repartition(5)
    got = {(r.doc_id, r.n_bytes): (r.kept, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs, crowded).collect()}
    seen: dict[bytes, int] = {}
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    for row in rows:
        data = (row.text or "").encode()
        for i in range(len(data) - 49):
            seen.setdefault(data[i:i + 50], row.doc_id)
    for row in rows:
        data = (row.text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if seen[data[i:i + 50]] < row.doc_id:
                gone[i:i + 50] = b"x" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert got[row.doc_id, len(data)] == (kept, len(data) - len(kept), len(re.findall(b"x+", bytes(gone))))
    assert repeats.remove_repeats(empty).count() == 0


def test_no_task_sorts_an_anchor_of_very_many_texts(spark):
    rows = [(i, f"{words(i, 9)} {words(40, 30)} {words(-i, 9)}") for i in range(1, 31)]
    listed = repeats._list_anchors(spark.createDataFrame(rows, "key long, text string"), 8)
    shared = repeats._shared_anchors(listed, 8, crowded=12).collect()
    assert len({r.key for r in shared if r.texts >= 8}) == 30
    sorted_together = Counter(a for r in shared if r.texts < 8 for a in np.frombuffer(r.anchors, np.uint32).tolist())
    assert max(sorted_together.values(), default=0) <= 12


def test_repeated_lines_go(spark, docs, empty):
    line = "one two three four five six seven eight nine"
    rows = [(1, line), (2, f"{line}\nkeep"), (3, line.replace("four", "4") + "\nso so"), (4, line.replace("six ", "")),
            (5, line + " ten\nkeep"), (6, line.replace("two", "2").replace("eight", "8")), (7, None), (8, "keep")]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in lines.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (line, 0), 2: ("keep", 1), 3: ("so so", 1), 4: ("", 1), 5: ("", 2), 6: (rows[5][1], 0),
                   7: (None, 0), 8: ("", 1)}
    assert lines.drop_repeated_lines(docs).count() == docs.count()
    assert lines.drop_repeated_lines(empty).count() == 0


def test_repeated_lines_are_those_of_all_pairs(spark):
    rng = random.Random(13)
    rows = [(i, "\n".join(" ".join(rng.choice("abc") for _ in range(rng.randint(7, 10))) for _ in range(4))) for i in range(60)]

    def alike(a: list, b: list) -> bool:
        if a == b:
            return True
        if min(len(a), len(b)) < lines.MIN_WORDS_NEAR or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    seen, expected = [], {}
    for i, text in rows:
        gone = []
        for number, line in enumerate(text.split("\n")):
            if any(alike(line.split(), other) for other in seen):
                gone.append(number)
            seen.append(line.split())
        if gone:
            expected[i] = gone
    got = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.lines for r in got} == expected


def test_short_lines_go_only_for_exact_repeats(spark):
    rows = [(1, "All rights reserved.\n--\nso it goes on"), (2, "all rights reserved\n--\nso it goes off\nEnd"), (3, "end\nends")]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "--\nso it goes off\nEnd", 3: "ends"}


def test_languages_of_held_out_documents(spark, empty):
    # Made-up vocabularies stand for two languages.
    stems = {"aa": ["kala", "mano", "tiru", "sepa"], "bb": ["schw", "grut", "zink", "flox"]}
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(stems[lang]) + rng.choice("aeo") for _ in range(60)), lang, "s", 0)
            for i in range(100) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows + [(200, None, "aa", "s", 0), (201, "12 !?", None, "s", 0)], DOCS)
    found = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    assert all(found[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in found)
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang, _, _ in rows)
    assert found[200].lang_pred == found[201].lang_pred == "und"
    assert language.identify_languages(empty).count() == 0
