"""Pack token ids of documents into sequences of a fixed length with almost no padding.

Each task packs the documents of its own input partition, so nothing is shuffled and a lost task is
simply run again. Documents are cut into full windows; what remains of each is placed online by the
sum-of-squares rule: an array counts the partly filled windows at every fill level, and the piece
goes to the level (an empty window included) that leaves the smallest sum of squared counts. When
the partition ends, the windows still open are filled up with pieces cut from the emptiest ones, so
at most one sequence per partition is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from launchframe.llm.byte_tokens import ByteEncoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
_NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
_ID_BYTES = 4


class LevelPacker:
    """Online packing of pieces ``(doc_id, start, ids, doc_tokens)`` into windows of ``size`` ids.

    ``rows`` collects finished pieces in the layout of ``SCHEMA``; ``sequence_id`` counts up from
    ``first_sequence``.
    """

    def __init__(self, size: int, first_sequence: int = 0):
        self.size, self.next_sequence, self.rows = size, first_sequence, []
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, width = len(ids) // _ID_BYTES, self.size * _ID_BYTES
        full = total // self.size
        for k in range(full):
            self._close([(doc_id, k * self.size, ids[k * width:(k + 1) * width], total)])
        if total % self.size:
            self._place((doc_id, full * self.size, ids[full * width:], total))

    def _place(self, piece: tuple) -> None:
        length = len(piece[2]) // _ID_BYTES
        levels = np.arange(self.size - length + 1)
        change = 2 * self.counts[levels + length] + 1
        change[-1] = 0  # a filled window is no longer partly filled
        change[1:] -= 2 * self.counts[levels[1:]] - 1
        change[1:][self.counts[levels[1:]] == 0] = np.iinfo(np.int64).max
        level = len(levels) - 1 - int(np.argmin(change[::-1]))  # among equals the fullest
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            self._close(window)
        else:
            self.counts[level + length] += 1
            self.open.setdefault(level + length, []).append(window)

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            length = len(ids) // _ID_BYTES
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.next_sequence, offset))
            offset += length
        self.next_sequence += 1

    def finish(self) -> None:
        """Fill the fullest open windows with pieces cut from the emptiest ones, then close all."""
        left = [(level, window) for level in sorted(self.open) for window in self.open[level]]
        self.open, low = {}, 0
        self.counts[:] = 0
        while low < len(left):
            level, window = left.pop()
            while level < self.size and low < len(left):
                donor = left[low][1]
                doc_id, start, ids, total = donor.pop()
                cut = max(0, len(ids) - (self.size - level) * _ID_BYTES)
                window.append((doc_id, start + cut // _ID_BYTES, ids[cut:], total))
                level += (len(ids) - cut) // _ID_BYTES
                if cut:
                    donor.append((doc_id, start, ids[:cut], total))
                left[low] = (sum(len(p[2]) for p in donor) // _ID_BYTES, donor)
                low += not donor
            self._close(window)


def pack_documents(docs: DataFrame, ranks_path: str, special: dict[str, int], tokenizer_path: str, end_id: int = 1,
                   window: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of each document's ids, with its place in a sequence (``SCHEMA``).

    ``ranks_path`` is a vocabulary of byte pieces and ranks and ``tokenizer_path`` the same one's full
    description, both files that every worker can open. ``end_id`` follows each document. A null or empty text is the end id alone; a text of any length is cut at
    window borders; repeated rows are packed once for each row; an empty table gives no rows; other
    columns are ignored.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = ByteEncoder(ranks_path, special, tokenizer_path), end_id.to_bytes(_ID_BYTES, "little")
        packer = LevelPacker(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encoder.encode(text.as_py() or "") + end)
            yield _rows(packer)
        packer.finish()
        yield _rows(packer)

    ids = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return ids.mapInArrow(pack, SCHEMA)


def _rows(packer: LevelPacker) -> pa.RecordBatch:
    columns = list(zip(*packer.rows)) or [()] * len(_NAMES)
    packer.rows = []
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _NAMES)


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(docs, f"{vocabulary}.tiktoken", {"<|endoftext|>": 50256}, f"{vocabulary}.json")
