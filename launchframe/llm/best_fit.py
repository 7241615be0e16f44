"""Pack whole documents into as few sequences of a fixed length as possible, without cutting them.

Only a document longer than a sequence is cut, into full sequences and a rest. Everything else goes to the
fullest open sequence that still has room for it. A limited number of sequences are open at a time; a bitset
with one bit for each amount of free space finds the right one in a single step, and where a new one must be
opened beyond the limit, the fullest one closes.

Each task packs the documents of its own input partition, so nothing is shuffled and a lost task is simply run
again. The documents of one batch are placed longest first, which leaves short ones to fill the gaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.llm.batches import bounded, utf8
from launchframe.llm.word_tokens import word_cache

SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
_ID_BYTES = 4


class OpenBins:
    """Online best fit into bins of ``size`` with at most ``most`` of them open."""

    def __init__(self, size: int, most: int, first: int = 0):
        self.size, self.most, self.next = size, most, first
        self.bits = self.open = 0  # bit n is set while a bin with n free places is open
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]  # by free places

    def _take(self, least: int) -> tuple[int, int]:
        """Remove the fullest open bin with at least so many free places; returns it and its free places."""
        free = least + (self.bits >> least & -(self.bits >> least)).bit_length() - 1
        found = self.bins[free].pop()
        self.bits ^= (not self.bins[free]) << free
        self.open -= 1
        return found, free

    def place(self, length: int) -> tuple[int, int]:
        """The bin for ``length`` places, 1 to ``size`` of them, and where in it they begin."""
        if self.bits >> length:
            found, free = self._take(length)
        else:
            found, free, self.next = self.next, self.size, self.next + 1
            if self.open == self.most and length < self.size:
                self._take(1)
        if left := free - length:
            self.bins[left].append(found)
            self.bits |= 1 << left
            self.open += 1
        return found, self.size - free


def pack_whole(docs: DataFrame, tokenizer_path: str, end_id: int = 0, size: int = 2048, most_open: int = 4096,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document with its ids (32-bit little-endian) and its place in a sequence.

    Fits tokenizers that drop white space. ``end_id`` follows each document. A null or empty text is the end id
    alone; a text with more than ``size`` ids is cut into pieces of that length and a rest; repeated rows are
    packed once each; a null id stays null; an empty table gives no rows; other columns are ignored.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, width = word_cache(tokenizer_path), end_id.to_bytes(_ID_BYTES, "little"), size * _ID_BYTES
        bins = OpenBins(size, most_open, TaskContext.get().partitionId() << 33)
        for batch in bounded(batches):
            pieces = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                ids = words.encode(text) + end
                pieces += [(doc_id, k, k * size, ids[k * width:(k + 1) * width]) for k in range(-(-len(ids) // width))]
            pieces.sort(key=lambda piece: len(piece[3]), reverse=True)
            rows = [(doc_id, k, start, length := len(ids) // _ID_BYTES, ids, *bins.place(length)) for doc_id, k, start, ids in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), SCHEMA)], schema=SCHEMA)

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return texts.mapInArrow(pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def best_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents whole in sequences of 2048 ids, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    packed = pack_whole(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
