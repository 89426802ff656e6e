"""Token ids in compact binary segments: patched frame-of-reference blocks.

A segment holds the ids of consecutive documents::

    header   magic "PFR1", number of ids (u32), number of blocks (u32)
    index    for each block: start of its data (u32), minimum (u32), width (u8), exceptions (u8)
    data     for each block: packed values, places of exceptions (u8 each), their values (u32 each)

A block has 128 ids. Their distances from the block's minimum are packed at
the width that holds most of them; the few that need more bits are listed
as exceptions. The index lets a reader unpack single blocks.

Segments are rows of a Parquet table, so they can live in any store that
Spark writes to, and a failed task leaves no half-written segment behind.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.words import in_pieces
from cabflow.llm.workers import prepare_workers
from cabflow.session import broadcast_if_small

BLOCK = 128
PERCENTILE = 90
SEGMENT_IDS = 1 << 20
END_ID = 2
REMEMBERED_WORDS = 400_000
# Unicode's white space, which is what the tokenizer's patterns go by; Python's own \s has more.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_HEADER = np.dtype([("magic", "S4"), ("ids", "<u4"), ("blocks", "<u4")])
_INDEX = np.dtype([("start", "<u4"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def pack_ids(ids: np.ndarray) -> bytes:
    """Encode ids (unsigned, 32 bits) as one segment."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], blocks * BLOCK - len(ids))]).astype(np.uint64)
    values = padded.reshape(blocks, BLOCK)
    index = np.zeros(blocks, _INDEX)
    index["least"] = values.min(axis=1, initial=np.iinfo(np.uint32).max)
    values = values - index["least"].astype(np.uint64)[:, None]
    typical = np.partition(values, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    index["width"] = np.ceil(np.log2(typical + np.uint64(1))).astype(np.uint8)
    large = values >> index["width"].astype(np.uint64)[:, None] > 0
    index["exceptions"] = large.sum(axis=1)
    sizes = index["width"].astype(np.int64) * (BLOCK // 8) + index["exceptions"].astype(np.int64) * 5
    index["start"] = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    data = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        if width:
            _put(data, index["start"][rows], _pack(np.where(large[rows], 0, values[rows]), int(width)))
    row, place = np.nonzero(large)
    if len(row):
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        start = index["start"][row].astype(np.int64) + index["width"][row].astype(np.int64) * (BLOCK // 8)
        data[start + nth] = place
        _put(data, start + index["exceptions"][row] + 4 * nth, values[row, place].astype("<u4")[:, None].view(np.uint8))
    return np.array([(b"PFR1", len(ids), blocks)], _HEADER).tobytes() + index.tobytes() + data.tobytes()


def unpack_ids(segment: bytes) -> np.ndarray:
    """The ids of one segment."""
    header = np.frombuffer(segment, _HEADER, 1)[0]
    if header["magic"] != b"PFR1":
        raise ValueError("not a token segment")
    blocks = int(header["blocks"])
    index = np.frombuffer(segment, _INDEX, blocks, _HEADER.itemsize)
    data = np.frombuffer(segment, np.uint8, offset=_HEADER.itemsize + index.nbytes)
    values = np.zeros((blocks, BLOCK), np.uint64)
    for width in np.unique(index["width"]):
        rows = np.flatnonzero(index["width"] == width)
        if width:
            at = index["start"][rows].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)
            values[rows] = _unpack(data[at], int(width))
    row = np.repeat(np.arange(blocks), index["exceptions"])
    if len(row):
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        start = index["start"][row].astype(np.int64) + index["width"][row].astype(np.int64) * (BLOCK // 8)
        at = (start + index["exceptions"][row] + 4 * nth)[:, None] + np.arange(4)
        values[row, data[start + nth]] = data[at].view("<u4")[:, 0]
    return (values + index["least"].astype(np.uint64)[:, None]).reshape(-1)[:int(header["ids"])].astype(np.uint32)


def _put(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
    data[starts.astype(np.int64)[:, None] + np.arange(rows.shape[1])] = rows


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 128 values of ``width`` bits into rows of bytes."""
    lanes = np.ascontiguousarray(values.T)
    words = np.zeros((2 * width + 1, values.shape[0]), np.uint64)
    for i in range(BLOCK):
        word, bit = divmod(i * width, 64)
        words[word] |= lanes[i] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= lanes[i] >> np.uint64(64 - bit)
    return np.ascontiguousarray(words[:-1].T).astype("<u8").view(np.uint8)


def _unpack(rows: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(np.ascontiguousarray(rows).view("<u8").T)
    values, mask = np.zeros((BLOCK, rows.shape[0]), np.uint64), np.uint64((1 << width) - 1)
    for i in range(BLOCK):
        word, bit = divmod(i * width, 64)
        values[i] = words[word] >> np.uint64(bit)
        if bit + width > 64:
            values[i] |= words[word + 1] << np.uint64(64 - bit)
    return (values & mask).T


class WordEncoder:
    """A byte-level BPE tokenizer that remembers the ids of words.

    Such a tokenizer never merges from a visible character into the white space
    after it. So each run of white space with the word that follows is encoded on its
    own, and every distinct one once. Words not met for a long time are forgotten.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.split = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.split(text) for text in texts]
        missing = set().union(*cut) - self.recent.keys()
        known = missing & self.older.keys()
        self.recent.update((word, self.older[word]) for word in known)
        new = list(missing - known)
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.recent[word] = np.array(encoded.ids, "<u4").tobytes()
        result = [b"".join(map(self.recent.__getitem__, words)) for words in cut]
        if len(self.recent) > REMEMBERED_WORDS:
            self.older, self.recent = self.recent, {}
        return result


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_path)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID,
                 segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every text and write its ids, ended by ``end_id``, in the order of ``doc_id``.

    A null text is an empty one. Equal ids are ordered by text, and a null id
    comes first. Each task writes a range of documents as segments of about
    ``segment_ids`` ids; a document is never cut.
    """
    prepare_workers(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        encoder, part, number, before = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0, 0
        ids, lengths, held = [], [], []

        def segment() -> pd.DataFrame:
            payload = pack_ids(np.frombuffer(b"".join(held), "<u4"))
            return pd.DataFrame({"part": [part], "segment": [number], "before": [before], "n_ids": [sum(lengths)],
                                 "doc_ids": [ids], "lengths": [lengths], "payload": [payload]})

        for batch in batches:
            texts, doc_ids = batch["text"].tolist(), batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            doc_ids = doc_ids.tolist()
            for piece in in_pieces(texts, 1 << 19):
                for doc_id, encoded in zip(doc_ids[piece], encoder.encode([t or "" for t in texts[piece]])):
                    held.append(encoded + end)
                    ids.append(doc_id)
                    lengths.append(len(encoded) // 4 + 1)
                if sum(lengths) >= segment_ids:
                    yield segment()
                    number, before, ids, lengths, held = number + 1, before + sum(lengths), [], [], []
        if held:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, "part int, segment int, before long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written folder: ``doc_id``, ``start`` (ids before it), ``ids`` (binary, 32 bits each)."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack_ids(row.payload).astype("<u4").tobytes()
                bounds = np.concatenate([[0], np.cumsum(row.lengths)]).astype(np.int64)
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.before + bounds[:-1],
                                    "ids": [ids[4 * a:4 * b] for a, b in zip(bounds[:-1], bounds[1:])]})

    prepare_workers(spark)
    segments = spark.read.parquet(path)
    # One row for each written part: their running total is small whatever the corpus.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return (segments.join(broadcast_if_small(parts), "part")
            .select("doc_ids", "lengths", "payload", (F.col("base") + F.col("before")).alias("before"))
            .mapInPandas(decode, "doc_id long, start long, ids binary"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Length and checksum of each document's ids."""
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
