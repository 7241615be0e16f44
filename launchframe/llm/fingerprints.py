"""Sketches that tell how much two versions of a text differ, and in which passages.

A text is cut into passages: its lines, and the sentences in them. The digests of the distinct passages
are hashed into the cells of an invertible Bloom lookup table, each into one cell of each of three
parts; a cell keeps a count and the XOR of its digests. Subtracting the tables of two texts cancels what
they share. A cell left with a single digest gives it away, taking that digest out of its other cells
uncovers more, and when all cells are empty the differing digests are known. Texts whose cells do not
empty are tried again with larger tables.

Cells are rows, so tables of any length are built and peeled by grouped sums. All of a text's digests lie
in one partition, which makes every such sum local: only the digests are shuffled, once an attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchframe.session import materialize

_PASSAGE_END = r"(?<=[\n ])(?<=\n|[.!?] )"
_CHECK_BITS = 20
_PARTS = 3
_BASE_BITS = 2
#: Cells of each part, per passage of both texts: in the first attempt, and times more in each next one.
_FIRST_SHARE = 0.7
_GROWTH = 2
_LEAST_CELLS = 4
_ROUNDS = 12
_FOUND = -1


def _checked(hash_: Column) -> Column:
    """``hash_`` with its lowest bits replaced by a check of the others."""
    high = F.shiftright(hash_, _CHECK_BITS)
    return F.shiftleft(high, _CHECK_BITS).bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit((1 << _CHECK_BITS) - 1)))


def passage_digests(text: Column) -> Column:
    """The distinct passages' digests; none for a null or empty text."""
    passages = F.array_remove(F.split(F.coalesce(text, F.lit("")), _PASSAGE_END), "")
    return F.array_distinct(F.transform(passages, lambda p: _checked(F.xxhash64(p))))


def _partitions(texts: DataFrame) -> int:
    """More than usual, as peeling needs many times the size of the digests."""
    return 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fingerprints(texts: DataFrame, versions: int) -> DataFrame:
    """``row`` and ``prints``: the smallest table of each text, with four cells a part, as hexadecimal text.

    ``texts`` has ``row`` (unique) and ``digests``, an array for each of so many versions. The cells are
    picked by bits of the digest; each that is not empty is written as its number, count and XOR.
    """
    cells = 1 << _BASE_BITS
    cell = lambda part: F.shiftright("k", _CHECK_BITS + part * _BASE_BITS).bitwiseAND(F.lit(cells - 1)) + part * cells
    tables = (texts.repartition(_partitions(texts), "row").select("row", F.posexplode("digests").alias("version", "keys"))
              .select("row", "version", F.explode("keys").alias("k"))
              .select("row", "version", "k", F.explode(F.array(*map(cell, range(_PARTS)))).alias("cell"))
              .groupBy("row", "version", "cell").agg(F.count("*").alias("n"), F.bit_xor("k").alias("k")))
    text = F.concat(F.hex("cell"), F.lpad(F.hex("n"), 8, "0"), F.lpad(F.hex("k"), 16, "0"))
    found = tables.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("version", text.alias("text")))).alias("found"))
    return found.select("row", F.array(*(F.array_join(F.filter("found", lambda c: c.version == v).text, "") for v in range(versions))).alias("prints"))


def _cell(part: int) -> Column:
    """The cell of digest ``k`` in one part of a table with ``size`` cells a part."""
    return F.pmod(F.xxhash64("k", F.lit(part)), F.col("size")) + F.col("size") * part


def _subtracted_tables(texts: DataFrame, others: int, share: float) -> DataFrame:
    """The cells of the first text's table minus those of each other text of the same ``row``."""
    passages = F.size(F.col("digests")[0]) + F.greatest(F.lit(0), *(F.size(F.col("digests")[v]) for v in range(1, others + 1)))
    placed = (texts.select("row", (_LEAST_CELLS + F.ceil(passages * share)).alias("size"), F.posexplode("digests").alias("version", "keys"))
              .select("row", "size", "version", F.explode("keys").alias("k"))
              .select("row", "size", "version", "k", F.explode(F.array(*map(_cell, range(_PARTS)))).alias("cell")))
    tables = placed.groupBy("row", "size", "cell").agg(*(column for v in range(others + 1) for column in (
        F.count_if(F.col("version") == v).alias(f"n{v}"),
        F.bit_xor(F.when(F.col("version") == v, F.col("k")).otherwise(F.lit(0))).alias(f"k{v}"))))
    return tables.select("row", "size", F.inline(F.array(*(F.struct(
        F.lit(v).alias("version"), F.col("cell"), (F.col("n0") - F.col(f"n{v}")).alias("n"),
        F.col("k0").bitwiseXOR(F.col(f"k{v}")).alias("k")) for v in range(1, others + 1))))).where("n != 0 OR k != 0")


def _peeled(cells: DataFrame, part: int) -> DataFrame:
    """``cells`` after taking out every digest that is alone in a cell of ``part``.

    Within a part a digest has one cell, so none is taken out twice. Those found are counted in an extra cell.
    """
    n, k = F.col("n"), F.col("k")
    alone = (F.abs(n) == 1) & (F.col("cell") == _cell(part)) & (_checked(k) == k)
    entry = lambda cell, n, k: F.struct(cell.cast("long").alias("cell"), n.cast("long").alias("n"), k.cast("long").alias("k"))
    taken = F.array(entry(F.lit(_FOUND), F.lit(1), F.lit(0)), *(entry(_cell(p), -n, k) for p in range(_PARTS) if p != part))
    return (cells.select("row", "size", "version", F.inline(F.when(alone, taken).otherwise(F.array(entry(F.col("cell"), n, k)))))
            .groupBy("row", "size", "version", "cell").agg(F.sum("n").alias("n"), F.bit_xor("k").alias("k"))
            .where("n != 0 OR k != 0"))


def count_differences(texts: DataFrame, others: int) -> DataFrame:
    """How many digests only one of two texts has, for the first of ``digests`` against each of the others.

    ``texts`` is a stored table of ``row`` (unique) and ``digests``, an array for each text. Returns ``row``
    and ``differing``, an array with a count for each other text; rows without any difference are left out.
    """
    share, done, left = _FIRST_SHARE, None, texts
    while True:
        cells = _subtracted_tables(left.repartition(_partitions(texts), "row"), others, share)
        for turn in range(_ROUNDS):
            cells = _peeled(cells, turn % _PARTS)
        found = F.array(*(F.sum(F.when((F.col("version") == v) & (F.col("cell") == _FOUND), F.col("n")).otherwise(0)) for v in range(1, others + 1)))
        tried = materialize(cells.groupBy("row").agg(found.alias("differing"), (F.max("cell") != _FOUND).alias("failed")), "peeled")
        recovered, failed = tried.where("NOT failed").drop("failed"), tried.where("failed").select("row")
        done = recovered if done is None else done.unionByName(recovered)
        if failed.isEmpty():
            return done
        left, share = texts.join(failed, "row", "left_semi"), share * _GROWTH


def compare_texts(versions: DataFrame, text_col: str, other_cols: list[str]) -> DataFrame:
    """The fingerprint of every text and the likeness of ``text_col`` to each of ``other_cols``.

    Returns the columns of ``versions`` without the texts, ``<column>_fingerprint`` for each text column and
    ``<column>_likeness`` for the others: twice the shared passages over all passages of both texts, 1 for
    two texts without any. Null and empty texts have no passages and an all-zero fingerprint; a repeated
    passage counts once; texts of any length are read whole; repeated rows are compared each by itself; an
    empty table stays empty.
    """
    columns = [text_col, *other_cols]
    rest = [c for c in versions.columns if c not in columns]
    kept = F.struct(F.lit(True).alias("read"), *(versions[c].alias(f"c{i}") for i, c in enumerate(rest)))
    cut = versions.select(kept.alias("kept"), F.array(*(passage_digests(versions[c]) for c in columns)).alias("digests"))
    texts = materialize(cut.select(F.monotonically_increasing_id().alias("row"), "kept", "digests"), "passages")
    differing = count_differences(texts.select("row", "digests"), len(other_cols))
    sizes = texts.select("row", "kept", F.transform("digests", F.size).alias("n"))
    both = lambda v: F.col("n")[0] + F.col("n")[v]
    return sizes.join(fingerprints(texts, len(columns)), "row", "left").join(differing, "row", "left").select(
        *(F.col(f"kept.c{i}").alias(c) for i, c in enumerate(rest)),
        *(F.concat(F.lpad(F.hex(F.col("n")[v]), 8, "0"), F.coalesce(F.col("prints")[v], F.lit(""))).alias(f"{c}_fingerprint") for v, c in enumerate(columns)),
        *(F.when(both(v) == 0, 1.0).otherwise(1 - F.coalesce(F.col("differing")[v - 1], F.lit(0)) / both(v)).alias(f"{c}_likeness")
          for v, c in enumerate(other_cols, 1)))
