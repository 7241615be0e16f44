"""Rule-based text quality as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed
rule; a policy is a set of bits that reject a document, so new policies, comparisons of policies and
ablations ("what would this rule alone cost?") need the ledger only, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 5

#: Rules in bit order, each true where a document fails it. Only append: stored ledgers keep their bits.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 20 * F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "unbroken_text": lambda: F.col("word_chars") > 40 * F.col("n_words"),
}
BASE_RULES = ("few_words", "repeated_words")
#: Versions of the filter: the rules that reject a document.
POLICIES = {"base": BASE_RULES, "v1": tuple(RULES)}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in ``words``."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(_WINDOW))))

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = _let(ranked, lambda r: F.sort_array(F.array_compact(F.transform(r, lambda w, k: F.when(
            F.coalesce(w.hash == F.get(r, k - 1).hash, F.lit(False))
            | F.coalesce(w.hash == F.get(r, k + 1).hash, F.lit(False)), w["at"])))))
        begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(starts, begin, lambda state, at: F.struct(
            (at + _WINDOW).alias("end"), (state.words + at + _WINDOW - F.greatest(at, state.end)).alias("words")),
            lambda state: state.words)

    repeated = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > _WINDOW, repeated).otherwise(0).cast("long")


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), the ``MEASURES`` and ``failures``, one bit per failed rule.

    Words are separated by ASCII white space. A null or empty text has no words and fails
    ``few_words``. Texts of any length are measured whole; each row by itself, repeated rows too; an
    empty table stays empty. Clashing names in ``docs`` do no harm, as they stay inside ``row``.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = F.transform(F.array(F.struct(words.alias("words"), lines.alias("lines"))), lambda t: F.struct(
        F.size(t.words).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(t.lines).cast("long").alias("n_lines"),
        (F.size(t.lines) - F.size(F.array_distinct(t.lines))).cast("long").alias("n_dup_lines"),
        _repeated_words(t.words).alias("n_repeat_words")))
    # A generator's columns stay as they are when filters move down; an alias would be computed again.
    measured = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.inline(measures))
    bits = [F.when(failed(), F.lit(1 << k)).otherwise(0).cast("long") for k, failed in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def failed_any(rules: tuple[str, ...]) -> Column:
    """Whether ``failures`` has the bit of one of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(_mask(rules))) != 0


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << k for k, name in enumerate(RULES) if name in rules)


def keep_good(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, unchanged."""
    return quality_ledger(docs, text_col).where(~failed_any(POLICIES[policy])).select("row.*")


def ablations(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of ``policy``: the documents that fail it, and those that only this rule rejects.

    The ledger shrinks to one count per combination of bits before anything else happens.
    """
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(_mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, name in enumerate(RULES) if name in POLICIES[policy]))
    per_rule = counts.select("bits", "count", F.explode(rules).alias("r"))
    failing = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return per_rule.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failing, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the current policy for all documents."""
    ledger = quality_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return ledger.select("row.doc_id", *MEASURES, "failures", failed_any(BASE_RULES).alias("base_failed"),
                         (~failed_any(BASE_RULES) & ~failed_any(POLICIES["v1"])).alias("kept"))
