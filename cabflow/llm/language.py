"""Language identification by rank-order profiles.

A language's profile ranks the n-grams (one to three characters, word ends
marked) that its training texts use most. A text is ranked in the same way
and goes to the language whose ranks its own are least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.words import in_pieces
from cabflow.llm.workers import prepare_workers

PROFILE_SIZE = 400
UNDETERMINED = "und"
_BITS = np.int64(21)  # one code point

_folded: np.ndarray | None = None


def _letters(text: str | None) -> np.ndarray:
    """Lower-case code points with every run of other characters as one space, spaces at both ends."""
    global _folded
    if _folded is None:
        _folded = np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.int64)
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    folded = _folded[points]
    space = folded == 32
    return folded[~(space & np.concatenate([[False], space[:-1]]))]


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, packed into integers, with their counts."""
    one = _letters(text)
    two = (one[:-1] << _BITS) | one[1:]
    three = (two[:-1] << _BITS) | one[2:]
    grams, counts = np.unique(np.concatenate([one, two, three]), return_counts=True)
    real = grams != 32
    return grams[real], counts[real]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Each language's ``size`` most frequent n-grams, most frequent first.

    Counts cover every row with a language and a text. Only the finished
    profiles reach the driver: ``size`` numbers for each language.
    """
    prepare_workers(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                for piece in in_pieces(texts, 1 << 19):
                    grams, counts = count_ngrams(" ".join(texts[piece]))
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    rows = docs.select("lang", "text").where("lang is not null and text is not null")
    counts = (rows.mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def predict_language(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """``lang_pred`` and ``score`` of a text, as a struct.

    The score is the share of the largest possible out-of-place distance that
    the best language stays below: 1 for equal ranks, 0 for no common n-gram.
    Null texts and texts without letters are ``und`` with score 0, and so is
    every text when there are no profiles. Ties go to the first language by name.
    """
    names = sorted(profiles)
    lookups = []
    for name in names:
        order = np.argsort(profiles[name])
        lookups.append((profiles[name][order], order))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            grams, counts = count_ngrams(text)
            if not len(grams) or not names:
                found.append((UNDETERMINED, 0.0))
                continue
            top = np.argsort(-counts, kind="stable")[:size]
            grams, ranks = grams[top], np.arange(len(top))
            distances = []
            for known, places in lookups:
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                there = known[at] == grams
                distances.append(np.where(there, np.minimum(np.abs(places[at] - ranks), size), size).sum())
            best = int(np.argmin(distances))
            found.append((names[best], 1.0 - float(distances[best]) / (size * len(grams))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from profiles learnt outside the held-out fold.

    Rows: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, one for each input row.
    """
    rows = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    profiles = learn_profiles(rows.where("not held_out"))
    return (rows.select("doc_id", "held_out", predict_language(F.col("text"), profiles).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def keep_identified(docs: DataFrame, min_score: float) -> DataFrame:
    """The documents whose language can be told, all columns unchanged.

    Documents without letters, and those less alike to every profile than ``min_score``, go.
    """
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = predict_language(F.col("text"), profiles)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
