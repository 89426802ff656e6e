"""Drop lines that an earlier line repeats, word for word or with one word changed.

Near-equal lines meet through their deletion neighbourhoods: every line
stands under the hash of its words and under the hashes of what is left when
one word is taken out. Two lines are one word apart exactly when

- the same is left after taking a word from the same place (one was replaced), or
- what is left of one is the whole of the other (one was added or taken out).

So it is enough to know the earliest line under each hash. No two lines are
ever paired, however many are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored
from cabflow.llm.words import _power_tables, hash_words, in_pieces, mix
from cabflow.llm.workers import prepare_workers

MIN_WORDS_NEAR = 8
_WHOLE = -1


def _ranges(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of words."""
    power, inverse = _power_tables(len(words) + 1)
    total = np.concatenate([[np.uint64(0)], np.add.accumulate(words * power[:len(words)])])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def _split(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all lines, where each line begins in them, and its text and number."""
    lines = [(t or "").split("\n") for t in texts]
    counts = np.array([len(x) for x in lines], np.int64)
    words, begins = hash_words(line for text in lines for line in text)
    text = np.repeat(np.arange(len(texts)), counts)
    return words, begins, text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)


def _hash_lines(docs: DataFrame, min_near: int) -> DataFrame:
    """Every line's hash, and its halves' hashes: lines one word apart have a half in common."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for piece in in_pieces(texts):
                words, begins, text, line = _split(texts[piece])
                start, end = begins[:-1], begins[1:]
                filled = end > start
                start, end, text, line = start[filled], end[filled], text[filled], line[filled]
                n, halves = end - start, []
                for longer in (0, 1):  # as itself, and as a longer line that lost a word
                    half = (n + longer) // 2
                    for side, hashes in enumerate((_ranges(words, start, start + half),
                                                   _ranges(words, start + half - longer, end))):
                        halves.append(mix(hashes + (2 * (n + longer) + side).astype(np.uint64)).view(np.int64))
                near = np.stack(halves, axis=1)
                yield pd.DataFrame({"doc_id": ids[piece][text], "line": line,
                                    "whole": _ranges(words, start, end).view(np.int64),
                                    "halves": pd.Series([h if k >= min_near else h[:0] for h, k in zip(near, n)],
                                                        dtype=object)})

    return docs.mapInPandas(run, "doc_id long, line int, whole long, halves array<long>")


def _neighbourhoods(docs: DataFrame) -> DataFrame:
    """For the given ``lines`` of each text: the hash of the whole and of all but one word, with that word's place."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["lines"].notna()]
            texts = batch["text"].tolist()
            for piece in in_pieces(texts):
                words, begins, text, line = _split(texts[piece])
                wanted = [np.isin(line[text == i], chosen) for i, chosen in enumerate(batch["lines"].iloc[piece])]
                at = np.flatnonzero(np.concatenate(wanted))
                start, n = begins[at], begins[at + 1] - begins[at]
                row = np.repeat(np.arange(len(at)), n + 1)
                place = np.arange(len(row)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1) + _WHOLE
                power, _ = _power_tables(len(words) + int(n.max(initial=0)) + 2)
                total = np.concatenate([[np.uint64(0)], np.add.accumulate(words * power[:len(words)])])
                _, inverse = _power_tables(len(words) + 1)
                left, right, cut = start[row], (start + n)[row], start[row] + np.maximum(place, 0)
                taken = place != _WHOLE
                # What follows the gap moves up by one word.
                before = (total[cut] - total[left]) * inverse[left]
                after = (total[right] - total[np.where(taken, cut + 1, cut)]) * inverse[left + taken]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].to_numpy()[piece][text[at]][row], "line": line[at][row],
                    "key": mix(before + after + (n[row] - taken).astype(np.uint64)).view(np.int64), "place": place})

    return docs.mapInPandas(run, "doc_id long, line int, key long, place int")


def repeated_lines(docs: DataFrame, min_near: int = MIN_WORDS_NEAR) -> DataFrame:
    """The lines to drop: rows ``doc_id``, ``lines`` (numbers from 0, in order).

    A line goes if an earlier one, by ``doc_id`` and place in the text, has the
    same words or differs by one word. Case and punctuation do not count. Lines
    without words always stay; those of fewer than ``min_near`` words go only for
    exact repeats. Rows without ``doc_id`` neither drop nor cause drops.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = F.struct("doc_id", "line")
    hashed = stored(_hash_lines(docs.where("doc_id is not null"), min_near), "line-hashes")
    first = hashed.groupBy("whole").agg(F.min(F.struct("doc_id", "line", "halves")).alias("first"))
    first = stored(first.select("whole", "first.*"), "first-lines")
    same = (hashed.select("whole", "doc_id", "line").join(first.select("whole", place.alias("first")), "whole")
            .where(place > F.col("first")).select("doc_id", "line"))
    halves = first.select("doc_id", "line", F.explode("halves").alias("half"))
    met = halves.groupBy("half").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("half")
    lines = halves.join(met, "half").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    variants = stored(_neighbourhoods(docs.join(lines, "doc_id")), "line-neighbourhoods")
    replaced = variants.groupBy("key", "place").agg(F.min(place).alias("alike"), F.count("*").alias("n"))
    whole = F.col("place") == _WHOLE
    resized = replaced.groupBy("key").agg(F.min(F.when(whole, F.col("alike"))).alias("shorter"),
                                          F.min(F.when(~whole, F.col("alike"))).alias("longer"),
                                          F.sum("n").alias("met")).where("met > 1")
    shared = replaced.join(resized, "key").select("key", "place", F.least(
        "alike", F.when(whole, F.col("longer")).otherwise(F.col("shorter"))).alias("earliest"))
    near = variants.join(shared, ["key", "place"]).where(place > F.col("earliest")).select("doc_id", "line")
    # An earlier twin of a near-equal line has the same neighbours, so copies need no second look.
    return same.union(near).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, min_near: int = MIN_WORDS_NEAR, count: str = "lines_dropped") -> DataFrame:
    """The documents without their repeated lines (see ``repeated_lines``).

    All rows and columns stay; ``text`` is shortened, and the column ``count``
    tells how many lines went; it replaces one of that name. Null texts stay null.
    """
    dropped = repeated_lines(docs, min_near).toDF("__id", "__lines")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, lines: pd.Series) -> pd.Series:
        result = []
        for text, gone in zip(texts, lines):
            if text is not None and gone is not None:
                gone = set(gone.tolist())
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            result.append(text)
        return pd.Series(result, dtype=object)

    marked = docs.join(dropped, docs["doc_id"] == dropped["__id"], "left")
    shortened = F.when(F.col("__lines").isNull(), docs["text"]).otherwise(
        cut(F.when(F.col("__lines").isNotNull(), docs["text"]), F.col("__lines")))
    columns = [shortened.alias("text") if c == "text" else docs[c] for c in docs.columns if c != count]
    return marked.select(*columns, F.coalesce(F.size("__lines"), F.lit(0)).alias(count))
