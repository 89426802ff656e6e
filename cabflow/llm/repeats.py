"""Remove long strings that an earlier document has already.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller ``doc_id``. Equal documents are decided as one. For
the others, suffixes are sorted, where equal strings come to lie side by side:

1. Every window has an anchor, the short string in it with the smallest hash,
   so equal windows have equal anchors. Anchors that only one text has are
   dropped, and most of the corpus with them.
2. The bytes around the remaining anchors go to the tasks by anchor. Where all
   surroundings of an anchor are equal, its first document is known at once.
3. Different surroundings that agree just before or just after their anchor are
   sorted by their suffixes; neighbours with ``WINDOW`` equal bytes share the
   window, and the smallest ``doc_id`` keeps it.
4. Anchors that very many texts have are not sorted in one place. Each piece of
   the corpus reduces the windows around them to its smallest documents, and
   these meet by the hash of the window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.stored import stored
from cabflow.llm.suffixes import sort_suffixes
from cabflow.llm.words import _power_tables, in_pieces, mix
from cabflow.llm.workers import prepare_workers

WINDOW = 50
ANCHOR = 24
REACH = WINDOW - ANCHOR  # how far before its anchor a window can begin
CONTEXT = WINDOW + REACH
BUCKET_BYTES = 1 << 24
CACHED_BYTES = 1 << 16
CROWDED = 1 << 13  # anchors that occur more often are decided by their windows' hashes
_DEALT = "texts int, keys binary, values binary"
SORT_SYMBOLS = 1 << 13  # sorting is fastest while its lists fit into the processor's cache


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a batch, where its texts begin, and the places and hashes of their anchors."""
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for piece in in_pieces(texts, CACHED_BYTES):
        start, end = bounds[piece.start], bounds[piece.stop]
        if end - start >= WINDOW:
            at, hashes = _choose_anchors(data[start:end], bounds[piece.start + 1:piece.stop] - start)
            places.append(at + start)
            found.append(hashes)
    return data, bounds, np.concatenate(places), np.concatenate(found)


def _choose_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _power_tables(len(data) + 1)
    total = np.concatenate([[np.uint64(0)], np.add.accumulate((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)])])
    hashes = mix((total[ANCHOR:] - total[:-ANCHOR]) * inverse[:len(data) - ANCHOR + 1])
    least = _sliding(hashes, REACH + 1, np.minimum)
    for end in ends:  # no window crosses the end of a text
        least[max(0, end - WINDOW + 1):end] = 0
    padded = np.concatenate([np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)])
    at = np.flatnonzero(_sliding(padded, REACH + 1, np.maximum) == hashes)
    return at, hashes[at]


def _deal(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order that puts anchors into buckets; each bucket that occurs, with its start and end in that order."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    return order, list(zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]))


def _list_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """The distinct anchors of each text, dealt into buckets: one row for each bucket and piece of a batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, texts = batch["key"].to_numpy(), batch["text"].tolist()
            for piece in in_pieces(texts):
                _, bounds, at, hashes = _anchors([t.encode() for t in texts[piece]])
                owner, (order, cuts) = np.searchsorted(bounds, at, "right") - 1, _deal(hashes, buckets)
                owner, low, rows = owner[order], hashes.astype(np.uint32)[order], []
                for bucket, a, b in cuts:  # a bucket's anchors are still in the order of the texts
                    starts = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
                    rows.append((bucket, keys[piece][owner[a:b][starts]], np.diff(starts, append=b - a), low[a:b].tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "keys", "counts", "anchors"])

    return docs.mapInPandas(run, "bucket int, keys array<long>, counts array<int>, anchors binary")


def _by_text(keys: np.ndarray, values: np.ndarray, buckets: int) -> pd.DataFrame:
    """Values of many texts as a few rows, one for each bucket of texts that occurs."""
    bucket = keys.view(np.uint64) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(keys)])
    parts = np.split(order, starts[1:]) if len(keys) else []
    return pd.DataFrame({"texts": bucket[starts].astype(np.int32), "keys": [keys[p].tobytes() for p in parts],
                         "values": [values[p].tobytes() for p in parts]})


def _gathered(dealt: DataFrame, size: int, name: str) -> DataFrame:
    """One row for each text and bucket with all its values, ``size`` bytes each, from rows of ``_by_text``."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(group["keys"]), np.int64)
        values = np.frombuffer(b"".join(group["values"]), f"V{size}")
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[:len(keys)]
        ends = np.append(starts[1:], len(keys))
        return pd.DataFrame({"texts": group["texts"].iloc[0], "key": keys[starts], name: [values[a:b].tobytes() for a, b in zip(starts, ends)]})

    return dealt.groupBy("texts").applyInPandas(run, f"texts int, key long, {name} binary")


def _shared_anchors(listed: DataFrame, buckets: int, crowded: int) -> DataFrame:
    """For each text the anchors that another text has too.

    Those that occur more than ``crowded`` times are in rows of their own, with ``texts`` from ``buckets`` on.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        anchors = np.frombuffer(b"".join(group["anchors"]), np.uint32)
        keys = np.repeat(np.concatenate(group["keys"].tolist()), np.concatenate(group["counts"].tolist()))
        order = np.lexsort((keys, anchors))
        anchors, keys = anchors[order], keys[order]
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        sizes = np.diff(np.append(starts, len(anchors)))
        shared = np.repeat(keys[starts] != keys[starts + sizes - 1], sizes)
        repeated = np.concatenate([[False], (anchors[1:] == anchors[:-1]) & (keys[1:] == keys[:-1])])
        many, shared = np.repeat(sizes > crowded, sizes), shared & ~repeated
        few, many = shared & ~many, shared & many
        dealt = _by_text(keys[few], anchors[few], buckets)
        if many.any():
            apart = _by_text(keys[many], anchors[many], buckets)
            dealt = pd.concat([dealt, apart.assign(texts=apart["texts"] + buckets)])
        return dealt

    return _gathered(listed.groupBy("bucket").applyInPandas(run, _DEALT), 4, "anchors")


def _find_anchors(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, where each begins, and the places, texts and hashes of the listed ``anchors``."""
    data, bounds, at, hashes = _anchors([t.encode() for t in part["text"]])
    owner, low = np.searchsorted(bounds, at, "right") - 1, hashes.astype(np.uint32)
    listed = np.zeros(len(at), bool)
    cuts = np.searchsorted(owner, np.arange(len(part) + 1))
    for a, b, anchors in zip(cuts[:-1], cuts[1:], part["anchors"]):
        listed[a:b] = np.isin(low[a:b], np.frombuffer(anchors, np.uint32))
    return data, bounds, at[listed], owner[listed], hashes[listed]


def _surroundings(docs: DataFrame, buckets: int) -> DataFrame:
    """The bytes around every shared anchor of each text, dealt into buckets by anchor.

    ``low`` and ``high`` bound the part of the surroundings that lies in the text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for piece in in_pieces(texts):
                part = batch.iloc[piece]
                data, bounds, at, owner, hashes = _find_anchors(part)
                order, cuts = _deal(hashes, buckets)
                at, owner = at[order], owner[order]
                padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(WINDOW, np.uint8)])
                context = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[at].copy()
                low = np.maximum(0, bounds[owner] - at + REACH)
                high = np.minimum(CONTEXT, bounds[owner + 1] - at + REACH)
                place = np.arange(CONTEXT)
                context[(place < low[:, None]) | (place >= high[:, None])] = 0
                rows = np.zeros(len(at), _ROW)
                rows["key"], rows["doc"] = part["key"].to_numpy()[owner], part["doc_id"].to_numpy()[owner]
                rows["at"], rows["low"], rows["high"], rows["context"] = at - bounds[owner] - REACH, low, high, context
                packed = [(bucket, b - a, pa.compress(rows[a:b].tobytes(), codec="zstd", asbytes=True))
                          for bucket, a, b in cuts]
                yield pd.DataFrame(packed, columns=["bucket", "n", "rows"])

    return docs.mapInPandas(run, "bucket int, n int, rows binary")


_ROW = np.dtype([("key", "<i8"), ("doc", "<i8"), ("at", "<i4"), ("low", "u1"), ("high", "u1"), ("context", "u1", CONTEXT)])


def _may_share(context: np.ndarray, kinds: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether surroundings agree with others of their anchor just before it, and just after it.

    Every window holds the half of its reach next to the anchor on one side or on
    the other, so where nothing else agrees on a side, no shared window lies there.
    """
    half, shares = REACH // 2, np.zeros((2, len(kinds)), bool)
    weights = mix(np.arange(1, half + 1, dtype=np.uint64))
    for i, start in enumerate((REACH - half, WINDOW)):
        side = mix(context[:, start:start + half][kinds].astype(np.uint64) @ weights) + anchor
        _, alike, times = np.unique(side, return_inverse=True, return_counts=True)
        shares[i] = times[alike] > 1
    return shares


def _first_documents(rows: np.ndarray) -> np.ndarray:
    """For each row and each window around its anchor the smallest document that has the window."""
    weights = mix(np.arange(1, CONTEXT + 3, dtype=np.uint64))
    anchor = rows["context"][:, REACH:WINDOW].astype(np.uint64) @ weights[:ANCHOR]
    whole = rows["context"].astype(np.uint64) @ weights[:CONTEXT]
    whole += rows["low"] * weights[-2] + rows["high"] * weights[-1]
    order = np.lexsort((rows["doc"], whole, anchor))
    anchor, whole = anchor[order], whole[order]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])])
    kinds, kind = order[new], np.empty(len(rows), np.int64)  # the first row of each kind has its smallest document
    kind[order] = np.cumsum(new) - 1
    first = np.repeat(rows["doc"][kinds][:, None], REACH + 1, axis=1)
    _, number = np.unique(anchor[new], return_inverse=True)
    before, after = _may_share(rows["context"], kinds, anchor[new])
    several = np.flatnonzero(before | after)
    several = several[np.argsort(number[several], kind="stable")]
    width, start = 2 * REACH + 2, 0
    while start < len(several):
        end = min(start + SORT_SYMBOLS // width, len(several))
        while end < len(several) and number[several[end]] == number[several[end - 1]]:
            end += 1  # the surroundings of one anchor are sorted together
        part = several[start:end]
        start = end
        # The anchor itself is equal, so one symbol stands for it; a zero ends what is around it.
        low, high = rows["low"][kinds[part]].astype(int), rows["high"][kinds[part]].astype(int)
        place, context = np.arange(CONTEXT), rows["context"][kinds[part]].astype(np.int64) + 1
        context[(place < low[:, None]) | (place >= high[:, None])] = 0
        symbols = np.zeros((len(part), width), np.int64)
        symbols[:, :REACH], symbols[:, REACH + 1:-1] = context[:, :REACH], context[:, WINDOW:]
        symbols[:, REACH] = 257 + number[part]
        needed = np.ones(symbols.shape, bool)
        needed[~before[part], :REACH // 2] = False
        needed[~after[part], REACH + 1 + REACH // 2:-1] = False
        suffix = np.flatnonzero(needed)[sort_suffixes(symbols[needed].tolist())]
        row, offset = np.divmod(suffix, width)
        full = (offset >= low[row]) & (offset + WINDOW <= high[row]) & (offset <= REACH)
        suffix, row, offset = suffix[full], row[full], offset[full]
        if len(suffix):
            window = np.lib.stride_tricks.sliding_window_view(symbols.reshape(-1), REACH + 1)
            differs = np.concatenate([[True], (window[suffix[1:]] != window[suffix[:-1]]).any(axis=1)])
            least = np.minimum.reduceat(rows["doc"][kinds[part]][row], np.flatnonzero(differs))
            first[part[row], offset] = least[np.cumsum(differs) - 1]
    return first[kind]


def _covered(surroundings: DataFrame, buckets: int) -> DataFrame:
    """The stretches of each text that an earlier document has: starts and ends in bytes, dealt by text."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(pa.decompress(packed, n * _ROW.itemsize, "zstd", asbytes=True)
                                      for n, packed in zip(group["n"].tolist(), group["rows"])), _ROW)
        offset = np.arange(REACH + 1)
        inside = (offset >= rows["low"][:, None]) & (offset + WINDOW <= rows["high"][:, None])
        known = np.pad(inside & (_first_documents(rows) < rows["doc"][:, None]), ((0, 0), (1, 1)))
        row, start = np.nonzero(known[:, 1:] & ~known[:, :-1])
        _, end = np.nonzero(~known[:, 1:] & known[:, :-1])
        spans = np.stack([rows["at"][row] + start, rows["at"][row] + end - 1 + WINDOW], axis=1).astype("<i4")
        return _by_text(rows["key"][row], spans, buckets)

    return surroundings.groupBy("bucket").applyInPandas(run, _DEALT)


_SEEN = np.dtype([("more", "<u8"), ("doc", "<i8"), ("key", "<i8"), ("start", "<i4")])


def _seen_earlier(hashes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether a smaller document among those given has the same window; ``more`` completes the hash."""
    order = np.lexsort((windows["doc"], windows["more"], hashes))
    hashes, more, doc = hashes[order], windows["more"][order], windows["doc"][order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (more[1:] != more[:-1])])[:len(doc)]
    earlier = np.empty(len(doc), bool)
    earlier[order] = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    return earlier


def _stretches(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' keys and the stretches that neighbouring windows make up."""
    windows = windows[np.lexsort((windows["start"], windows["key"]))]
    key, start = windows["key"], windows["start"]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (start[1:] > start[:-1] + 1)])[:len(key)]
    last = np.concatenate([new[1:], [True]])[:len(key)]
    return key[new], np.stack([start[new], start[last] + WINDOW], axis=1).astype("<i4")


def _covered_in_crowds(docs: DataFrame, buckets: int) -> DataFrame:
    """The same as ``_covered`` for anchors that very many texts have, with no task that holds one anchor's texts."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for piece in in_pieces(batch["text"].tolist()):
                part = batch.iloc[piece]
                data, bounds, at, owner, _ = _find_anchors(part)
                start = at[:, None] + np.arange(-REACH, 1)
                start = np.unique(start[(start >= bounds[owner][:, None]) & (start + WINDOW <= bounds[owner + 1][:, None])])
                owner = np.searchsorted(bounds, start, "right") - 1
                power, inverse = _power_tables(len(data) + 1)
                values, hashes = data.astype(np.uint64) + np.uint64(1), []
                for v in (values, mix(values)):
                    total = np.concatenate([[np.uint64(0)], np.add.accumulate(v * power[:len(data)])])
                    hashes.append(mix((total[start + WINDOW] - total[start]) * inverse[start]))
                windows = np.zeros(len(start), _SEEN)
                windows["more"], windows["start"] = hashes[1], start - bounds[owner]
                windows["doc"], windows["key"] = part["doc_id"].to_numpy()[owner], part["key"].to_numpy()[owner]
                earlier = _seen_earlier(hashes[0], windows)
                known = _by_text(*_stretches(windows[earlier]), buckets).assign(open=False)
                # The others are dealt by their hash, to meet those of other pieces.
                others = _by_text(hashes[0][~earlier].view(np.int64), windows[~earlier], buckets).assign(open=True)
                yield pd.concat([known, others])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(group["keys"]), np.uint64)
        windows = np.frombuffer(b"".join(group["values"]), _SEEN)
        return _by_text(*_stretches(windows[_seen_earlier(hashes, windows)]), buckets)

    reduced = stored(docs.mapInPandas(reduce, f"{_DEALT}, open boolean"), "crowded-windows")
    return (reduced.where("not open").drop("open")
            .union(reduced.where("open").groupBy("texts").applyInPandas(merge, _DEALT)))


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Every document's text without what earlier documents have.

    Rows ``doc_id``, ``kept`` (binary: the remaining UTF-8 bytes, which may cut a
    character), ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches). All
    strings are judged on the input. A null text is an empty one. Rows without
    ``doc_id`` lose nothing and take nothing from others, and neither do rows of
    the same ``doc_id`` from each other. ``crowded`` changes how the work is
    spread, not the result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    known = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
    owners = stored(known.groupBy("key").agg(F.min("doc_id").alias("first"), F.sum(F.octet_length("text")).alias("n")),
                    "distinct-texts")
    buckets = max(8, math.ceil((owners.agg(F.sum("n")).first()[0] or 0) / BUCKET_BYTES))
    shared = _shared_anchors(_list_anchors(known, buckets), buckets, crowded)
    shared = stored(owners.select("key", "first").join(shared, "key"), "shared-anchors")
    parts = known.join(shared, "key").where(F.col("doc_id") == F.col("first"))
    parts = parts.select("key", "doc_id", "text", "anchors", "texts")
    spans = _covered(_surroundings(parts.where(F.col("texts") < buckets), buckets), buckets)
    if not shared.where(F.col("texts") >= buckets).isEmpty():
        spans = spans.union(_covered_in_crowds(parts.where(F.col("texts") >= buckets), buckets))
    spans = _gathered(spans, 8, "spans").drop("texts")
    found = stored(owners.select("key", "first").join(spans, "key", "left"), "repeated-spans")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = []
            for text, copy, spans in zip(batch["text"], batch["copy"], batch["spans"]):
                data = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                pairs = np.frombuffer(spans, "<i4").reshape(-1, 2) if spans is not None else np.zeros((0, 2), int)
                if copy:
                    pairs = np.array([[0, len(data)]])
                np.add.at(edge, pairs[:, 0], 1)
                np.add.at(edge, pairs[:, 1], -1)
                gone = np.cumsum(edge)[:-1] > 0
                begins = gone & ~np.concatenate([[False], gone[:-1]])
                result.append((data[~gone].tobytes(), len(data), int(gone.sum()), int(begins.sum())))
            yield pd.DataFrame(result, columns=["kept", "n_bytes", "n_removed", "n_spans"]).assign(doc_id=batch["doc_id"].to_numpy())

    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("copy")
    spans = F.when(F.col("doc_id").isNotNull(), F.col("spans")).alias("spans")
    return (texts.join(found, "key", "left").select("doc_id", "text", copy, spans)
            .mapInPandas(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def summarise_kept(kept: DataFrame) -> DataFrame:
    """What is left of each document as a digest."""
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
