"""Formatting conversations as training windows within a token budget.

A turn is written ``<|role|>``, line feed, text, ``<|end|>``, line feed. In texts
``<|`` becomes ``<||``, so no text can hold a mark, and the original comes back
exactly. A long conversation is cut between turns into windows; each repeats the
system turn and the last few turns before it, and every assistant turn is a target
of the loss in one window only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_TOKENS = 2048
HISTORY_TOKENS = 512
HISTORY_TURNS = 3
BYTES_PER_TOKEN = 3
#: Turn numbers that are windowed together; longer conversations are dealt over several groups.
GROUP_TURNS = 512
END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>\n"))


def format_windows(turns: DataFrame, max_tokens: int = MAX_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, part, window`` (their order), ``text``, ``repeated`` (turns in
    front that earlier windows already hold) and ``loss`` (``begin, length`` of each
    target in ``text``, in code points). Tokens are estimated from the bytes.

    Prefix sums of the turns' tokens choose the cuts: turns whose last tokens fall in
    the same stretch share a window, and a turn longer than a stretch has its own, so
    only a turn that alone exceeds the budget can make a window do so.

    A null text or role counts as empty, a null turn number comes first, rows that
    repeat a turn number follow each other by role and text, and rows without a
    conversation form one of their own. An empty table gives no windows; other
    columns are ignored.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        escape(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("body"),
    )
    whole = F.concat(_header(F.col("role")), "body", F.lit(END))
    # The system turn of a conversation is its first turn, if that is one.
    opening = F.min(F.struct("turn", (F.col("role") != "system").alias("other"), whole.alias("system")))
    systems = rows.groupBy(F.col("conv_id").alias("system_conv")).agg(opening.alias("first")).where(~F.col("first.other")).select(
        "system_conv", F.col("first.turn").alias("system_turn"), "first.system"
    )
    tokens = lambda text: F.ceil(F.octet_length(text) / BYTES_PER_TOKEN)
    stretch = F.greatest(
        (F.lit(max_tokens - history_tokens) - F.coalesce(tokens(F.col("system")), F.lit(0))) / 2, F.lit(max_tokens // 8)
    )
    sized = rows.join(systems, F.col("conv_id").eqNullSafe(F.col("system_conv")), "left").select(
        "conv_id", "turn", "role", "body", "system", "system_turn", stretch.alias("stretch"), tokens(whole).alias("tokens"),
        F.floor(F.col("turn") / GROUP_TURNS).alias("own_part"),
    )
    # The last turns of a group also go to the next one, as its history.
    near_end = F.pmod("turn", F.lit(GROUP_TURNS)) >= GROUP_TURNS - HISTORY_TURNS
    parts = F.when(near_end, F.array("own_part", F.col("own_part") + 1)).otherwise(F.array("own_part"))
    dealt = sized.withColumn("part", F.explode(parts)).withColumn("past", F.col("part") != F.col("own_part"))

    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "body")
    end = F.sum(F.when(F.col("past"), 0).otherwise(F.col("tokens"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.withColumn("n", F.row_number().over(order)).withColumn(
        "window", F.when(~F.col("past"), 2 * F.floor((end - 1) / F.col("stretch")) + (F.col("tokens") <= F.col("stretch")).cast("int"))
    )
    turn = F.struct(F.col("role"), F.col("body"))
    starts = ~F.col("window").eqNullSafe(F.lag("window").over(order))
    history, used = [], F.lit(0)
    for back in range(1, HISTORY_TURNS + 1):
        used = used + F.lag("tokens", back).over(order)
        fits = starts & (used <= history_tokens) & (F.lag("role", back).over(order) != "system")
        history.insert(0, F.when(fits, F.lag(turn, back).over(order)))
    windows = placed.withColumn("history", F.when(starts, F.array_compact(F.array(*history)))).where(~F.col("past")).groupBy(
        "conv_id", "part", "window"
    ).agg(
        F.array_sort(F.collect_list(F.struct("n", "role", "body"))).alias("own"),
        F.max_by("history", -F.col("n")).alias("history"),
        F.min("turn").alias("first_turn"),
        F.min("system").alias("system"),
        F.min("system_turn").alias("system_turn"),
    )
    write = lambda t: F.concat(_header(t["role"]), t["body"], F.lit(END))
    again = F.when(F.col("first_turn") > F.col("system_turn"), F.col("system"))
    front = F.concat(F.coalesce(again, F.lit("")), F.array_join(F.transform("history", write), ""))
    framed = windows.withColumn("front", front).withColumn("repeated", F.size("history") + again.isNotNull().cast("int"))
    spans = F.aggregate(
        "own",
        F.struct(F.length("front").alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("loss")),
        lambda seen, t: F.struct(
            (seen["at"] + F.length(write(t))).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(seen["loss"], F.array(F.struct((seen["at"] + F.length(_header(t["role"]))).alias("begin"), F.length(t["body"]).alias("length")))),
            ).otherwise(seen["loss"]).alias("loss"),
        ),
        lambda seen: seen["loss"],
    )
    return framed.select(
        "conv_id", "part", "window", F.concat("front", F.array_join(F.transform("own", write), "")).alias("text"), "repeated", spans.alias("loss")
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``conv_id, part, window, turns`` (``role, text``) and ``targets``.

    ``turns`` leaves out the repeated ones; ``targets`` are the texts under the loss mask.
    """
    written = F.split("text", r"<\|end\|>\n")
    fresh = F.slice(written, F.col("repeated") + 1, F.size(written) - F.col("repeated") - 1)
    body_at = lambda t: F.instr(t, "|>\n") + 3
    turns = F.transform(fresh, lambda t: F.struct(
        F.url_decode(F.substr(t, F.lit(3), F.instr(t, "|>\n") - 3)).alias("role"), unescape(F.substr(t, body_at(t))).alias("text")
    ))
    targets = F.transform("loss", lambda span: unescape(F.substr(F.col("text"), span["begin"] + 1, span["length"])))
    return windows.select("conv_id", "part", "window", turns.alias("turns"), targets.alias("targets"), F.length("text").alias("chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the windows back and digest each conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn in order;
    ``loss_sha256`` all text under the loss mask, joined without gaps.
    """
    per_window = read_windows(format_windows(turns)).select(
        "conv_id", "part", "window", F.size("turns").alias("n"), "chars",
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join("targets", "").alias("target"),
    )
    whole = per_window.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("part", "window", "said", "target"))).alias("all"),
    )
    said, target = F.array_join(F.col("all.said"), ""), F.array_join(F.col("all.target"), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(target).cast("bigint").alias("loss_chars"),
        F.sha2(target, 256).alias("loss_sha256"), "formatted_chars",
    )
