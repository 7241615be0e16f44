"""Probability of texts under a subword model, summed over all segmentations.

The pieces are those of an existing vocabulary. Segmenting the training words with its own scores
gives each piece a unigram probability; a word's probability is then the sum over every way to build
it from pieces, by forward recursion in log space. Pieces never cross a space, so a text's
probability is the product over its words and the end mark, and each distinct word is scored once.

Frequent words, at most ``TABLE_SHARE`` of them by construction, go to every task as a table; the rare
rest is joined by word, where no key can be large.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.llm.batches import bounded, utf8
from launchframe.session import materialize

#: A word goes to every task if it makes up at least one in so many occurrences.
TABLE_SHARE = 2_000_000
_LONGEST_SHARED = 64
_SMOOTHING = 0.1
_FOLDS = 10
_SPACE_MARK = "▁"
_PARTS = "row long, doc_id long, word string, n long, known long, base double, score double"


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: one in ten, by a checksum of its id."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % _FOLDS == 0


class Lattice:
    """Log10 probability of words as the sum over their segmentations into ``pieces`` (log10 each)."""

    def __init__(self, pieces: dict[str, float]):
        self._natural = {piece: score * math.log(10) for piece, score in pieces.items()}
        self._longest = max(map(len, pieces))

    def __call__(self, word: str) -> float:
        text, sums = _SPACE_MARK + word, [0.0]
        for end in range(1, len(text) + 1):
            first = max(0, end - self._longest)
            ways = [sums[k] + score for k in range(first, end) if (score := self._natural.get(text[k:end])) is not None]
            if text[end - 1] not in self._natural:  # a character outside the vocabulary is spelled in bytes
                ways.append(sums[-1] + sum(self._natural[f"<0x{b:02X}>"] for b in text[end - 1].encode("utf-8", "replace")))
            most = max(ways)
            sums.append(most + math.log(sum(math.exp(way - most) for way in ways)))
        return sums[-1] / math.log(10)


def _word_counts(docs: DataFrame) -> DataFrame:
    """Distinct words with their occurrences in training texts (``c``) and in all texts (``n``)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 64 << 20):
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                seen[held_out(doc_id)].update(text.lower().split())  # of bytes: A-Z and ASCII spaces only
            words = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()).cast(pa.string()), pa.array([seen[0][w] for w in words], pa.int64()),
                 pa.array([seen[0][w] + seen[1][w] for w in words], pa.int64())], ["word", "c", "n"])

    counts = docs.mapInArrow(count, "word string, c long, n long")
    return materialize(counts.groupBy("word").agg(F.sum("c").alias("c"), F.sum("n").alias("n")), "words")


def _piece_scores(words: DataFrame, model_path: str, training_texts: int) -> dict[str, float]:
    """Log10 probability of each piece of the vocabulary, from the training words' segmentations."""
    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = sentencepiece.SentencePieceProcessor(model_file=model_path), Counter()
        for batch in batches:
            for ids, n in zip(model.encode(batch.column(0).to_pylist(), num_threads=1), batch.column(1).to_pylist()):
                for piece in ids:
                    seen[piece] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    counted = words.where("c > 0").select("word", "c").mapInArrow(segment, "piece long, n long")
    found = dict(counted.groupBy("piece").agg(F.sum("n")).toArrow().to_pandas().itertuples(index=False))
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    found[model.eos_id()] = training_texts
    total = sum(found.values()) + _SMOOTHING * model.get_piece_size()
    return {model.id_to_piece(k): math.log10((found.get(k, 0) + _SMOOTHING) / total) for k in range(model.get_piece_size())}


def score_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: fold, token counts, a smoothed word-unigram score and the lattice score (log10).

    Tokens are the words, separated by ASCII white space with A-Z lower-cased, and one end mark. A
    null or empty text is the end mark alone; texts of any length are scored whole; repeated rows are
    counted and scored once each; a row without an id is held out; an empty table gives no rows; other
    columns are ignored.
    """
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(_FOLDS)) == 0
    words, ends = _word_counts(docs), docs.where(~fold).count()
    totals = words.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.sum("n")).first()
    train_tokens = (totals[0] or 0) + ends
    below = math.log10(max(train_tokens + _SMOOTHING * (totals[1] + (ends > 0) + 1), _SMOOTHING))
    pieces = _piece_scores(words, model_path, ends)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            scores = pa.array(map(lattice, batch.column(0).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], ["word", "c", "n", "score"])

    scored = materialize(words.mapInArrow(score, "word string, c long, n long, score double").select(
        "word", "n", (F.col("c") > 0).cast("long").alias("known"), (F.log10(F.col("c") + _SMOOTHING) - below).alias("base"), "score"), "scored")
    frequent = scored.where((F.col("n") >= (totals[2] or 0) / TABLE_SHARE) & (F.length("word") <= _LONGEST_SHARED)).toArrow()
    table = {word.encode(): values for word, *values in zip(*(frequent[c].to_pylist() for c in ("word", "known", "base", "score")))}
    shared = docs.sparkSession.sparkContext.broadcast(table)
    end = int(ends > 0), math.log10(ends + _SMOOTHING) - below, pieces["</s>"]

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the sums over frequent words, and one for each of its rare words."""
        known, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in bounded(batches, 8 << 20):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                row, counts, sums = row + 1, Counter(text.lower().split()), [1, *end]
                for word, n in counts.items():
                    if found := known.get(word):
                        sums = [sums[0] + n, sums[1] + n * found[0], sums[2] + n * found[1], sums[3] + n * found[2]]
                    else:
                        rows.append((row, None, word.decode(), n, None, None, None))
                rows.append((row, doc_id, None, *sums))
            names = [field.split()[0] for field in _PARTS.split(", ")]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    split = materialize(docs.mapInArrow(parts, _PARTS), "parts")
    rare = split.where("word is not null").select("row", "word", F.col("n").alias("times")).join(scored.drop("n"), "word").groupBy("row").agg(
        F.sum("times").alias("n"), *(F.sum(F.col("times") * F.col(c)).alias(c) for c in ("known", "base", "score")))
    sums = split.where("word is null").select("row", "doc_id", *(F.col(c).alias(f"own_{c}") for c in ("n", "known", "base", "score"))).join(rare, "row", "left")
    both = {c: F.col(f"own_{c}") + F.coalesce(c, F.lit(0)) for c in ("n", "known", "base", "score")}
    return sums.select("doc_id", fold.alias("held_out"), both["n"].alias("n_tokens"), both["known"].alias("n_known"),
                       F.lit(train_tokens).cast("long").alias("train_tokens"), both["base"].alias("base_score"), both["score"].alias("score"))


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from nine tenths of them."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
