"""Credentials are found plain and encoded, and mapped to their place. All of them are made up."""

from __future__ import annotations

import base64
import gzip
import re
import urllib.parse
import zlib

from launchframe.llm import secret_scan
from launchframe.llm.secret_scan import all_finds, plain_finds, redact_secrets, scan_secrets

SECRET = "password=made-up-value-123"  # made up for the tests


def _wrapped(kind: str, text: str) -> str:
    raw = text.encode()
    return {"url": "".join(f"%{b:02X}" for b in raw), "quote": urllib.parse.quote(text),
            "unicode": "".join(f"\\u{ord(c):04x}" for c in text), "base64": base64.b64encode(raw).decode(),
            "urlsafe": base64.urlsafe_b64encode(raw).decode().rstrip("="),
            "zlib": base64.b64encode(zlib.compress(raw)).decode(),
            "gzip": base64.b64encode(gzip.compress(raw)).decode()}[kind]


def test_single_and_nested_layers():
    kinds = ["url", "quote", "unicode", "base64", "urlsafe", "zlib", "gzip"]
    for outer in kinds:
        for inner in [None, *kinds]:
            body = _wrapped(outer, SECRET if inner is None else _wrapped(inner, SECRET))
            text = f"é before {body} after"
            assert any(kind == "assign" and start >= 9 and end <= 9 + len(body) for start, end, kind in all_finds(text)), (outer, inner)


def test_place_inside_an_escaped_word():
    text = "see x%3Fa%26token%3Dabcdefgh12 end"
    assert (text.index("token"), text.index(" end"), "assign") in all_finds(text)


def test_name_and_value_apart_and_escaped():
    texts = ['{"password": "\\u0070assw0rd123"}', "password = %68unter2hunter2", "p%61ssword = hunter2hunter2",
             "p%61ssword = \\u0068unter2hunter2", "%E2%82 p%2561ssword = %68unter2hunter2"]  # made up for the test
    for text in texts:
        start = text.index("p", text.index(" p") if text.startswith("%E2") else 0)
        end = len(text.rstrip('"}'))
        assert (start, end, "assign") in all_finds(f"{text}\nnext line"), text


def test_wrapped_base64_and_text_before_it():
    noise = " ".join(f"{k * 7919 % 10007:x}" for k in range(400))
    raw = f"{noise[:40]} {SECRET} {noise}".encode()
    for data in (raw, zlib.compress(raw), gzip.compress(raw)):
        for width in (64, 76):
            body = base64.b64encode(data).decode()
            lines = [body[k:k + width] for k in range(0, len(body), width)]
            for gap in ("\n", "\r\n", "\n    "):
                assert any(kind == "assign" for *_, kind in all_finds(f"key: |{gap}{gap.join(lines)}\nnext words here")), (data[:2], width, gap)
        for before in ("/cfg/", "key-", "a_", "x+", "https://example.com/v1/cfg/", "abc", "ab", "a"):
            text = f"see {before}{base64.b64encode(data).decode()} end"
            assert any(kind == "assign" for *_, kind in all_finds(text)), (data[:2], before)
    lines = base64.encodebytes(b"x" * 45 + b" " + SECRET.encode() + b" end").decode()  # the find crosses the first line end
    assert {(61, 97, "assign")} == all_finds(lines)


def test_compressed_text_is_read_to_its_end(monkeypatch):
    monkeypatch.setattr(secret_scan, "MAX_UNPACKED", 5000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 200, raising=False)
    for at in (100, 4980, 5001, 9790, 30_000):
        raw = ("é" + "a b " * 10_000)[:at] + f" {SECRET} " + "é c " * 2000
        body = base64.b64encode(zlib.compress(raw.encode())).decode()
        assert all_finds(f"x {body} y") == {(2, 2 + len(body), "assign"), (2, 2 + len(body), "bomb")}, at
    body = base64.b64encode(zlib.compress(f"{SECRET} é".encode())).decode()
    assert all_finds(body) == {(0, len(body), "assign")}


def test_plain_finds_equal_the_stated_patterns():
    text = ("PassWord : 'abcdefgh' token=short secret==longenough api_key=12345678 AKIAABCDEFGHIJKL AKIA1 "
            + "0123456789abcdef" * 2 + " " + "a" * 31 + " Z" + "b" * 40)
    want = [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    want += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    got = plain_finds(text)
    assert [f for f in got if f[2] != "assign"] == want
    assert [text[a:b] for a, b, kind in got if kind == "assign"] == ["PassWord : 'abcdefgh", "secret==longenough", "api_key=12345678"]


def test_odd_rows_and_redaction(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, f"x {SECRET} y " * 3000, "a"), (3, f"x {SECRET} y", "a"),
            (None, _wrapped("base64", SECRET), "a"), (5, "clean%%% text \\u12 %zz", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = scan_secrets(docs).collect()
    assert sorted(r.n_assign for r in got) == [0, 0, 0, 0, 1, 3000]
    assert [r.spans for r in got if r.doc_id in (1, 2, 5)] == ["", "", ""]
    assert [r.spans != "" for r in got if r.doc_id is None] == [True]
    texts = [r.text for r in redact_secrets(docs).collect()]
    assert texts[:2] == [None, ""] and texts[3] == "x [secret] y" and texts[5] == rows[5][1] and SECRET not in texts[2]
    assert scan_secrets(docs.limit(0)).count() == 0
