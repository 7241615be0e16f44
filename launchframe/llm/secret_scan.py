"""Find credentials in texts, also inside nested encoded layers.

Three patterns are searched in each text: assignments such as ``password = ...``, access key ids and
long hexadecimal strings. A worklist then unwraps what is encoded inside the text (percent escapes,
``\\uXXXX`` escapes, base64, and zlib or gzip data inside base64), searches each decoded layer with
the same patterns and looks for further layers in it, until nothing new appears. A layer already seen
at the same place is not opened again, so cyclic encodings end. Every find is mapped back to the code
points of the original text that carry it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which finds at the same place are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LEAST_VALUE = 8

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Lines that follow each other are one string where each further one holds nothing else.
_BASE64 = re.compile(r"""[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++(?=={0,2}[ \t"'<,;)]*(?:[\r\n]|\Z)))*+={0,2}""")
_PACKED = re.compile(rb"\x78[\x01\x5e\x9c\xda]|\x1f\x8b\x08")
#: Printable UTF-8 that is long enough for a credential.
_PRINTED = re.compile(
    rb"(?:[\t-\r\x20-\x7e]|\xc2[\xa0-\xbf]|[\xc3-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    rb"|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}")
#: A compressed layer is searched in pieces of this many bytes; one that holds more is also reported whole, as ``bomb``.
MAX_UNPACKED = 1 << 26
#: Each further piece repeats so many bytes of the one before.
OVERLAP = 1 << 20

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()),
                    ("n_hex", pa.int64()), ("base_sha256", pa.string()), ("spans", pa.string())])


class Layer(NamedTuple):
    """Decoded text; character i comes from ``starts[i]`` to ``ends[i]`` of the original text."""
    text: str
    starts: np.ndarray
    ends: np.ndarray
    oversized: bool = False


def plain_finds(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each credential that stands in ``text`` as it is."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def all_finds(text: str) -> set[tuple[int, int, str]]:
    """The finds of ``text`` and of every layer encoded in it, at their places in ``text``."""
    found, seen = set(plain_finds(text)), set()
    work = [Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1))]
    while work:
        outer = work.pop()
        for inner in _layers(outer):
            place = int(inner.starts[0]), int(inner.ends[-1])
            if (key := (*place, hashlib.sha256(inner.text.encode("utf-8", "surrogatepass")).digest())) in seen:
                continue
            seen.add(key)
            if inner.oversized:
                found.add((*place, "bomb"))
            found.update((int(inner.starts[a]), int(inner.ends[b - 1]), kind) for a, b, kind in plain_finds(inner.text))
            work.append(inner)
    return found


def _layers(layer: Layer) -> Iterator[Layer]:
    """What is encoded inside ``layer``: all of it with one escape level less, and each base64 string.

    Escapes are taken out of the whole text, so that a name and its value stay side by side.
    """
    for mark, pattern, decode in (("%", _PERCENT, _percent), ("\\u", _UNICODE, _unicode)):
        if mark in layer.text and pattern.search(layer.text):
            yield _unescape(layer, pattern, decode)
    for match in _BASE64.finditer(layer.text):
        yield from _from_base64(layer, match)


def _percent(escapes: str) -> list[tuple[str, int]]:
    """Characters of a run of percent escapes, each with the length of its escape."""
    text = bytes.fromhex(escapes.replace("%", "")).decode("utf-8", "surrogateescape")
    return [(c, 3 * len(c.encode("utf-8", "surrogateescape"))) for c in text]


def _unicode(escapes: str) -> list[tuple[str, int]]:
    text = bytes.fromhex(escapes.replace("\\u", "")).decode("utf-16-be", "surrogatepass")
    return [(c, 12 if ord(c) > 0xFFFF else 6) for c in text]


def _unescape(layer: Layer, pattern: re.Pattern, decode: Callable) -> Layer:
    chars, first, last, at = [], [], [], 0
    for match in pattern.finditer(layer.text):
        chars.append(layer.text[at:match.start()])
        first.append(np.arange(at, match.start()))
        last.append(first[-1])
        decoded = decode(match[0])
        chars += [char for char, _ in decoded]
        upto = match.start() + np.cumsum([width for _, width in decoded])
        first.append(np.concatenate(([match.start()], upto[:-1])))
        last.append(upto - 1)
        at = match.end()
    chars.append(layer.text[at:])
    first.append(np.arange(at, len(layer.text)))
    last.append(first[-1])
    return Layer("".join(chars), layer.starts[np.concatenate(first)], layer.ends[np.concatenate(last)])


def _from_base64(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Texts and compressed texts inside a base64 string, wherever in it they begin.

    Other characters of the alphabet may stand before the encoded text, such as a path, so the string is
    decoded at each of the four alignments.
    """
    signs = np.frombuffer(match[0].rstrip("=").encode(), np.uint8)
    places = match.start() + np.flatnonzero(signs > 32)  # without line breaks and indents
    body = "".join(match[0].rstrip("=").split()).replace("-", "+").replace("_", "/")
    for skip in range(4):
        whole = body[skip:len(body) - ((len(body) - skip) % 4 == 1)]
        data = base64.b64decode(whole + "=" * (-len(whole) % 4))
        for packed in _PACKED.finditer(data):
            if packed.start() % 3 == 0:  # an encoded text begins with a whole group of four characters
                start = layer.starts[places[skip + packed.start() * 4 // 3]]
                yield from _unpacked(data[packed.start():], start, layer.ends[match.end() - 1])
        for printed in _PRINTED.finditer(data):
            lead = np.frombuffer(printed[0], np.uint8) & 0xC0 != 0x80
            first = printed.start() + np.flatnonzero(lead)
            last = np.append(first[1:], printed.end()) - 1
            yield Layer(printed[0].decode(), layer.starts[places[skip + first * 4 // 3]],  # three bytes stand in four characters
                        layer.ends[places[skip + last * 4 // 3 + 1]])


def _unpacked(data: bytes, start: int, end: int) -> Iterator[Layer]:
    """The text compressed in ``data``, to its end, in overlapping pieces."""
    unpacker, kept, oversized = zlib.decompressobj(47), b"", False
    while True:
        try:
            more = unpacker.decompress(data, MAX_UNPACKED - len(kept))
        except zlib.error:  # not compressed text, or a large one that is damaged from here on
            if kept:
                yield Layer(" ", np.array([start]), np.array([end]), True)
            return
        if not more:
            return
        data, piece = unpacker.unconsumed_tail, kept + more
        oversized |= bool(kept)
        text = piece.decode("utf-8", "replace")
        yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)), oversized)
        if unpacker.eof:
            return
        kept = piece[-OVERLAP:]


def _listed(found: Iterable[tuple[int, int, str]]) -> str:
    order = {kind: k for k, kind in enumerate(KINDS)}
    ranked = sorted(found, key=lambda f: (f[0], order.get(f[2], len(order)), f[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ranked)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts per kind, a digest of the plain finds, and all finds (``SCHEMA``).

    ``spans`` lists ``kind:start:end`` in code points, decoded layers included. A null text counts as
    empty and has no finds; texts of any length are searched whole; every row is scanned by itself, so
    repeated rows give equal results; an empty table gives no rows; other columns are ignored.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                plain = plain_finds(text)
                kinds = [kind for _, _, kind in plain]
                rows.append((doc_id, *map(kinds.count, KINDS), hashlib.sha256(_listed(plain).encode()).hexdigest(),
                             _listed(all_finds(text))))
            columns = zip(*rows) if rows else [()] * len(_ARROW)
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _ARROW)], schema=_ARROW)

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(scan, SCHEMA)


def redact_secrets(docs: DataFrame, text_col: str = "text", marker: str = "[secret]") -> DataFrame:
    """``docs`` with every find in ``text_col`` replaced by ``marker``; overlapping finds become one.

    All rows and columns stay; a null text stays null, and texts without a find are unchanged.
    """
    def redacted(text: str | None) -> str | None:
        if text is None or not (found := sorted(all_finds(text))):
            return text
        parts, at = [], 0
        for start, end, _ in found:
            if start >= at:
                parts += [text[at:start], marker]
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn(text_col, redact(text_col))


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
