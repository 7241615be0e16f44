"""Subword ids of texts through a table of distinct words.

The tokenizer drops white space and never merges across it, so a text's ids are its words' ids in
order. Spark counts the distinct words, the frequent ones are encoded once, and this table is joined
back to the texts by word position. It holds the words that make up at least one in two million of all
occurrences, so it has at most two million rows whatever the corpus, and can go to every task. Each
rarer word is encoded in the task that meets it: shuffling it to a table and back would cost more.
Decoding looks each id's piece up in an array of all pieces.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from launchframe.llm.batches import bounded, utf8
from launchframe.session import materialize

#: A word is in the shared table if it makes up at least one in so many occurrences.
TABLE_SHARE = 2_000_000
_LONGEST_KEPT = 64
_KEPT_WORDS = 1_000_000
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordCache(dict):
    """Maps a word's UTF-8 bytes to its ids as 32-bit integers; encodes words it does not hold.

    ``shared`` words stay; of the others a limited number is kept. The tokenizer must drop white space, ignore
    case and divide words between ASCII letters and the marks behind them, but not inside of either.
    """

    def __init__(self, tokenizer_path: str, shared: dict[bytes, bytes] | None = None):
        super().__init__(shared or {})
        self._shared = shared or {}
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            ids = array("i", self._tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids).tobytes()
        elif letters == word:  # needs no normalising but lower case, which takes most of the time
            ids = array("i", [piece.id for piece in self._model.tokenize(word.decode().lower())]).tobytes()
        else:
            ids = self[letters] + self[word[len(letters):]]
        if len(word) <= _LONGEST_KEPT:
            if len(self) >= len(self._shared) + _KEPT_WORDS:
                self.clear()
                self.update(self._shared)
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text; the tokenizer must drop white space."""
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_cache(tokenizer_path: str) -> WordCache:
    """One cache for all tasks that a worker process runs."""
    return WordCache(tokenizer_path)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each distinct word (separated by ASCII white space) of all texts with its number of occurrences.

    Words are counted per batch before they are shuffled, so a frequent word travels once per batch.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 64 << 20):
            counts: Counter[bytes] = Counter()
            for text in utf8(batch.column(0)):
                counts.update(text.split())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                              pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(docs[text_col]).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_word_ids(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> dict[bytes, bytes]:
    """The ids of every word that makes up at least ``1 / TABLE_SHARE`` of all occurrences."""
    total = Observation()
    counts = word_counts(docs, text_col).observe(total, F.sum("n").alias("n"))
    short = materialize(counts.where((F.col("n") > 1) & (F.length("word") <= _LONGEST_KEPT)), "words")
    frequent = short.where(F.col("n") >= (total.get["n"] or 0) / TABLE_SHARE).select("word")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_cache(tokenizer_path)
        for batch in batches:
            words = utf8(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([table[w] for w in words], pa.binary())],
                                             ["word", "ids"])

    found = frequent.mapInArrow(encode, "word binary, ids binary").toArrow()
    return dict(zip(found["word"].to_pylist(), found["ids"].to_pylist()))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the tokenizer's ids of the whole text without special tokens added.

    Fits tokenizers that drop white space. A null or empty text has no ids; texts of any length are
    encoded whole; each row is encoded by itself, repeated ones too; an empty table gives no rows;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_word_ids(docs, tokenizer_path, text_col))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordCache(tokenizer_path, shared.value)
        for batch in bounded(batches, 8 << 20):
            ids = [table.encode(text) for text in utf8(batch.column(1))]
            starts = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(starts), values)],
                                             ["doc_id", "ids"])

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the ids' pieces, joined as the tokenizer does.

    For tokenizers without a decoder of their own, which put one space between pieces. Null ids give
    an empty text. The pieces are one constant array, in which each id finds its own by position.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    names = "\n".join(tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size()))  # no piece has a line break
    pieces, ids = F.split(F.lit(names), "\n"), F.coalesce("ids", F.array().cast("array<int>"))
    return encoded.select("doc_id", ids.alias("ids"), F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), " ").alias("decoded"))


def word_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of all documents."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
