"""Repeated passages against a search through all runs of words."""

import random
import re

import pytest

from cabflow.llm import passages, stored

DOCS = "doc_id long, text string, seeds int, starts string"


@pytest.mark.parametrize("max_ids", [stored.MAX_SENT_IDS, 3])
def test_repeated_passages_go(spark, monkeypatch, max_ids):
    monkeypatch.setattr(stored, "MAX_SENT_IDS", max_ids)
    rng = random.Random(3)
    vocabulary = ["a", "A", "é", "x.", "日本", "b c", " ", "zz"]  # made-up words; these blanks do not separate
    passage = [[rng.choice(vocabulary) for _ in range(n)] for n in (49, 50, 51, 80, 300)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice(vocabulary) + str(rng.randint(0, 99)) for _ in range(rng.randint(0, 60))]
            part = rng.choice(passage)
            at = rng.randint(0, 20) if len(part) > 60 else 0
            words += part[at:len(part) - rng.randint(0, 5)] if rng.random() < 0.5 else part
        rows.append((rng.randint(1, 1000) * 1000 + i, "".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words), 1, "x"))
    rows += [(rows[5][0], rows[6][1], 1, "x"), rows[7], (None, rows[8][1], 1, "x"), (1, None, 1, "x"), (2, "", 1, "x"),
             (3, " ".join(["same"] * 500), 1, "x"), (4, " ".join(["same"] * 52), 1, "x")]
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")
    first = {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = split(text)
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        words = split(text)
        gone = bytearray(len(words))
        for i in range(len(words) - 49):
            if doc_id is not None and first[tuple(words[i:i + 50])] < doc_id:
                gone[i:i + 50] = b"x" * 50
        spans = [m.span() for m in re.finditer(b"x+", bytes(gone))]
        expected.append((str(doc_id), " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(map(bool, gone)), spans))
    assert sum(e[3] for e in expected) > 1000
    found = passages.remove_passages(spark.createDataFrame(rows, DOCS).repartition(7)).collect()
    got = [(str(r.doc_id), r.kept, r.n_words, r.n_removed, [tuple(s) for s in r.repeats]) for r in found]
    assert sorted(got) == sorted(expected)


def test_no_documents(spark):
    assert passages.remove_passages(spark.createDataFrame([], DOCS)).count() == 0
