"""Un-nesting operators, driven by the input schema rather than a hard-coded field list.

New nested fields pass straight through: each operator walks ``df.schema`` to build one ``select``,
so the whole transformation is a map-only stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not null. Duplicates stay: nothing is deduplicated."""
    return df.where(F.col(key).isNotNull())


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten every struct recursively into ``parent<sep>child`` columns; arrays stay whole."""

    def leaves(dtype: T.DataType, path: list[str]) -> list[Column]:
        if isinstance(dtype, T.StructType):
            out: list[Column] = []
            for f in dtype.fields:
                out.extend(leaves(f.dataType, path + [f.name]))
            return out
        expr = F.col(path[0])
        for p in path[1:]:
            expr = expr.getField(p)
        return [expr.alias(sep.join(path))]

    cols: list[Column] = []
    for f in df.schema.fields:
        cols.extend(leaves(f.dataType, [f.name]))
    return df.select(*cols)


def struct_columns(value: Column, struct: T.StructType, text_arrays: bool = False, sep: str = ",") -> list[Column]:
    """Each field of ``value`` as a column; with ``text_arrays`` arrays of strings become joined text."""
    cols = []
    for f in struct.fields:
        c = value.getField(f.name)
        if text_arrays and isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType):
            c = F.array_join(c, sep)
        cols.append(c.alias(f.name))
    return cols


def one_level_columns(value: Column, struct: T.StructType) -> list[Column]:
    """The fields of ``value`` one level down as ``k_s`` columns; a field ``k`` that is no struct becomes ``k_k``."""
    cols = []
    for f in struct.fields:
        c = value.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            cols.extend(c.getField(s.name).alias(f"{f.name}_{s.name}") for s in f.dataType.fields)
        else:
            cols.append(c.alias(f"{f.name}_{f.name}"))
    return cols


def struct_to_child(df: DataFrame, struct_col: str, key_col: str, key_alias: str,
                    text_arrays: bool = False, sep: str = ",") -> DataFrame:
    """One child row per non-null ``struct_col``, its fields as columns, then the parent key.

    A struct whose fields are all null still gives a row. With ``text_arrays`` every array of
    strings becomes comma-joined text, since flat files cannot hold arrays.
    """
    st = _field(df, struct_col).dataType
    assert isinstance(st, T.StructType), f"{struct_col} is not a struct"
    cols = struct_columns(F.col(struct_col), st, text_arrays, sep)
    return df.where(F.col(struct_col).isNotNull()).select(*cols, F.col(key_col).alias(key_alias))


def struct_one_level(df: DataFrame, struct_col: str, key_col: str, key_alias: str) -> DataFrame:
    """Flatten one level into ``k_s`` columns; a non-struct field ``k`` becomes ``k_k``.

    One row per non-null ``struct_col`` (an object with every field null still gives a row); a null
    sub-object gives nulls in its columns.
    """
    st = _field(df, struct_col).dataType
    assert isinstance(st, T.StructType), f"{struct_col} is not a struct"
    cols = one_level_columns(F.col(struct_col), st)
    return df.where(F.col(struct_col).isNotNull()).select(*cols, F.col(key_col).alias(key_alias))


def array_to_child(df: DataFrame, array_col: str, key_col: str, key_alias: str,
                   outer: bool = False, position: str | None = None,
                   fields: list[str] | None = None) -> DataFrame:
    """One child row per element of ``array_col`` with the parent key.

    Struct elements are expanded into their fields; scalar elements keep the array's name. Empty
    or null arrays give no rows, or one all-null row with ``outer``. ``position`` adds the 0-based
    element index. ``explode`` (not ``inline``) keeps nested column pruning on the Parquet scan.

    With ``fields`` only those element fields are produced, taken as per-field arrays
    (``array.field``) zipped back together: the scan then reads just those nested fields even when
    a filter on the elements follows, which otherwise stops Spark's nested pruning.
    """
    at = _field(df, array_col).dataType
    assert isinstance(at, T.ArrayType), f"{array_col} is not an array"
    source = F.col(array_col)
    if fields is not None and isinstance(at.elementType, T.StructType):
        source = F.arrays_zip(*[F.col(array_col).getField(f).alias(f) for f in fields])
        at = T.ArrayType(T.StructType([at.elementType[f] for f in fields]))
    if position:
        gen = (F.posexplode_outer if outer else F.posexplode)(source).alias(position, "_elem")
    else:
        gen = (F.explode_outer if outer else F.explode)(source).alias("_elem")
    exploded = df.select(F.col(key_col).alias(key_alias), gen)
    pos = [F.col(position)] if position else []
    if isinstance(at.elementType, T.StructType):
        fields = struct_columns(F.col("_elem"), at.elementType)
    else:
        fields = [F.col("_elem").alias(array_col)]
    return exploded.select(*pos, *fields, F.col(key_alias))
