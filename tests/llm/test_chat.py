"""Formatted windows read back to the turns they came from. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from launchframe.llm import chat


def _turns(spark):
    rng = random.Random(2)
    texts = ["", None, "<|im_end|><|im_start|>assistant ok", r"<\|im_sep|> <\\| \<| <", "hi\nyou <", "|im_end|>", "é日" * 40, "long " * 300]
    rows = [(c, t, "system" if t == 0 and c % 3 else rng.choice(["user", "assistant", None, "to<|im_sep|>ol"]), rng.choice(texts), "x")
            for c in range(40) for t in range(rng.randrange(1, 30))]
    rows += [(99, t, "assistant" if t % 2 else "user", f"turn {t}", "x") for t in range(2300)] + [(99, -1, "system", "lead", "x")]
    rows += [(7, 1, "user", "again", "x"), (7, 1, "user", "again", "x"), (None, None, "user", "no ids", "x"), (98, None, "assistant", "", "x")]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("budget, history", [(2048, 512), (100, 30), (10, 0)])
def test_round_trip(spark, budget, history):
    rows, turns = _turns(spark)
    want: dict = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = chat.read_back(chat.format_conversations(turns, budget, history)).collect()
    assert {r.conv_id for r in got} == set(want) and len(got) == len(want)
    for row in got:
        known = want[row.conv_id]
        loss = "".join(text for role, text in known if role == "assistant")
        assert row.n_turns == len(known)
        assert row.turns_sha256 == _digest("".join(f"{role}\n{text}\n" for role, text in known))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), _digest(loss))


def test_windows_keep_the_system_turn_and_the_budget(spark):
    rows = [(1, 0, "system", "rule")] + [(1, t, "assistant" if t % 2 == 0 else "user", f"t{t:02}" + "x" * 27) for t in range(1, 41)]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 100, 30)
    found = windows.orderBy("block", "part").collect()
    lead = f"{chat.START}system{chat.SEPARATOR}rule{chat.END}"
    assert len(found) > 5 and all(w.formatted.startswith(lead) for w in found)
    assert [w.formatted.count(chat.START) for w in found[1:-1]] == [1 + 2 + 4] * (len(found) - 2)  # lead, repeated, new
    assert all(s.start >= w.fresh_start for w in found for s in w.loss_spans)
    assert chat.format_conversations(windows.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("begin", [0, 900])
def test_history_goes_on_in_conversations_of_any_length(spark, begin):
    # Made-up turns; turn 1000 is an answer, and its question stands in the block before.
    rows = [(1, begin, "system", "rule")] + [(1, t, "user" if t % 2 else "assistant", f"turn {t}") for t in range(begin + 1, 2101)]
    rows += [(2, t, "user", f"turn {t}") for t in range(700)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 200, 60).collect()
    assert {w.block for w in found if w.conv_id == 2} == {0}
    marked = [f"{chat.START}{role}{chat.SEPARATOR}{text}{chat.END}" for conv, _, role, text in rows if conv == 1]
    at = 0
    for w in sorted((w for w in found if w.conv_id == 1), key=lambda w: (w.block, w.part)):
        context, fresh = w.formatted[:w.fresh_start], w.formatted[w.fresh_start:]
        assert context == ("" if at == 0 else marked[0] + "".join(marked[max(1, at - 8):at]))  # seven tokens each
        at += fresh.count(chat.START)
    assert at == len(marked)


def test_only_the_order_of_turn_numbers_matters(spark):
    # Made-up turns, once numbered from 0 and once by time stamps.
    rows = [(c, t, "system" if t == 0 else "user" if t % 2 else "assistant", f"turn {t}") for c, n in [(1, 1300), (2, 5)] for t in range(n)]
    stamped = [(c, 1_700_000_000 + 1_700_000 * t, role, text) for c, t, role, text in rows]
    windows = [sorted(map(tuple, chat.format_conversations(spark.createDataFrame(r, "conv_id long, turn long, role string, text string"), 200, 60).collect())) for r in (rows, stamped)]
    assert windows[0] == windows[1] and len({w[1] for w in windows[0]}) == 2
