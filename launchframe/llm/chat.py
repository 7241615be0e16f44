"""Conversations as training windows of limited length with a loss mask.

Prefix sums of the turns' sizes cut a conversation between turns into windows whose new turns fit the
budget. Each later window repeats the system turn and as much of the turns before it as the history
limit allows. Only assistant texts among the new turns carry loss, so every target counts once.

A turn is ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break. Inside roles and texts one
backslash is put between ``<`` and ``|``, behind any that stand there already, so no text can imitate
a mark and taking one backslash out restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchframe.operators.sequences import sequence_within

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Turns of one conversation that are arranged together; longer conversations are split here.
BLOCK_TURNS = 1000
_BYTES_A_TOKEN = 3
_LEAST_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """A cheap size in tokens: a third of the bytes, and the turn's own marks."""
    return F.ceil(F.octet_length(text) / _BYTES_A_TOKEN).cast("long") + _LEAST_TOKENS


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: t.formatted), "")


def _windows(turns: Column, lead: Column, budget: int, history: int) -> Column:
    """All windows of one block of sorted ``turns``; ``lead`` is the system turn, an array of 0 or 1.

    Turns of earlier blocks stand first, as ``carried``; they serve as history only.
    """
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.coalesce(F.get(lead, F.lit(0)).tokens, F.lit(0)))
    begin = F.struct(F.array(F.lit(0).cast("long")).alias("sums"), F.lit(0).cast("long").alias("opened"),
                     F.array().cast("array<int>").alias("first"))

    def place(state: Column, turn: Column) -> Column:
        before = F.element_at(state.sums, -1)
        opens = ~turn.carried & ((F.size(state.first) == 0) | (before + turn.tokens - state.opened > room))
        return F.struct(F.concat(state.sums, F.array(before + turn.tokens)).alias("sums"),
                        F.when(opens, before).otherwise(state.opened).alias("opened"),
                        F.when(opens, F.concat(state.first, F.array(F.size(state.sums) - 1))).otherwise(state.first).alias("first"))

    def window(cuts: Column, first: Column, k: Column) -> Column:
        after = F.coalesce(F.get(cuts.first, k + 1), F.size(turns))
        repeated = F.filter(turns, lambda t, i: (i < first) & ~t.leads & (F.get(cuts.sums, first) - F.get(cuts.sums, i) <= history))
        context = F.when(~F.coalesce(F.get(turns, first).leads, F.lit(False)), F.concat(_joined(lead), _joined(repeated))).otherwise("")
        return F.struct(k.alias("part"), context.alias("context"), F.slice(turns, first + 1, after - first).alias("fresh"))

    cuts = F.array(F.aggregate(turns, begin, place))
    return F.flatten(F.transform(cuts, lambda c: F.transform(c.first, lambda first, k: window(c, first, k))))


def _loss_spans(context: Column, fresh: Column) -> Column:
    """Code points of the assistant texts among the ``fresh`` turns, as ``(start, end)`` in the window."""
    begin = F.struct(F.length(context).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        stop = state.at + F.length(turn.formatted)
        end = stop - len(END)
        span = F.struct((end - turn.text_chars).alias("start"), end.alias("end"))
        return F.struct(stop.alias("at"), F.when(turn.target, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    return F.aggregate(fresh, begin, step, lambda state: state.spans)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``block`` and ``part`` (the windows' order), ``formatted``, ``fresh_start``
    (where the new turns begin) and ``loss_spans``. Rows with the same turn number are ordered by role
    and text, and repeated rows stay. A null text or role counts as empty, a null turn comes first, a
    null ``conv_id`` is a conversation of its own. A turn larger than the budget is a window by itself
    and is never cut. An empty table gives no rows; other columns are ignored.

    Turns are numbered by their order, so gaps between turn numbers do not matter. Each block also gets the turns
    before it that can still be history.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("conv_id").alias("conversation"), "turn", role.alias("role"), text.alias("text"))
    numbered = sequence_within(rows, "conversation", [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()], carry=[])
    block_of = lambda position: F.floor((position - 1) / BLOCK_TURNS)
    dealt = numbered.select("conv_id", "position", "role", "text", F.posexplode(F.sequence(
        block_of(F.col("position")), block_of(F.col("position") + history // _LEAST_TOKENS))).alias("ahead", "block"))
    escaped = dealt.select("conv_id", "block", "position", "role", "text", (F.col("ahead") > 0).alias("carried"),
                           escape(F.col("role")).alias("role_out"), escape(F.col("text")).alias("text_out"))
    leads = (F.col("position") == 1) & (F.col("role") == "system")  # the system turn that opens the conversation
    row = F.struct("position", F.concat(F.lit(START), "role_out", F.lit(SEPARATOR), "text_out", F.lit(END)).alias("formatted"),
                   F.length("text_out").alias("text_chars"), estimated_tokens(F.col("text_out")).alias("tokens"),
                   (F.col("role") == "assistant").alias("target"), "carried", leads.alias("leads"))
    blocks = escaped.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(row)).alias("turns"), F.every("carried").alias("ended"))
    opening = blocks.where("block = 0").select("conv_id", "block", "turns", F.filter(F.slice("turns", 1, 1), lambda t: t.leads).alias("lead"))
    lead = opening.select(F.col("conv_id").alias("led"), "lead")
    later = blocks.where("block > 0 and not ended").join(lead, F.col("conv_id").eqNullSafe(F.col("led"))).select("conv_id", "block", "turns", "lead")
    known = opening.unionByName(later)
    windows = known.select("conv_id", "block", F.inline(_windows(F.col("turns"), F.col("lead"), budget, history)))
    return windows.select("conv_id", "block", "part", F.concat("context", _joined(F.col("fresh"))).alias("formatted"),
                          F.length("context").alias("fresh_start"), _loss_spans(F.col("context"), F.col("fresh")).alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the text under loss as they stand in ``windows``."""
    fresh = F.expr("substring(formatted, fresh_start + 1)")
    targets = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s.start + 1, s.end - s.start)))
    part = F.struct("block", "part", fresh.alias("fresh"), F.array_join(targets, "").alias("loss"))
    whole = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"),
                                           F.sum(F.length("formatted")).alias("formatted_chars"))
    joined = whole.select("conv_id", "formatted_chars", F.inline(F.array(F.struct(
        F.array_remove(F.split(F.array_join("parts.fresh", ""), r"<\|im_end\|>\n"), "").alias("turns"),
        F.array_join("parts.loss", "").alias("loss")))))
    lines = F.transform("turns", lambda t: F.concat(
        unescape(F.regexp_replace(F.substring_index(t, SEPARATOR, 1), r"^<\|im_start\|>", "")), F.lit("\n"),
        unescape(F.substring_index(t, SEPARATOR, -1)), F.lit("\n")))
    return joined.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                         F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                         F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                         F.col("formatted_chars").cast("long"))
