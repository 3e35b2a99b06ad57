"""Mixing documents so that token totals per domain match target weights.

A table labels some documents with a domain. From it a naive Bayes classifier
learns how a few traits of a text (kept in a small number of steps) speak for each
domain, and gives every document a share in each. Projected gradient descent then
finds a rate for each document (how often it is read per pass), so that the
expected tokens of each domain meet the targets with the least change. All of it is
DataFrame expressions and grouped sums; per step only one number per domain leaves
the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.storage import stored

#: Steps that each trait of a text is kept in.
STEPS = 24
#: Weight of staying near rate 1 against meeting the targets.
PULL = 1e-4
MAX_ROUNDS = 200
TOLERANCE = 2e-4
BYTES_PER_TOKEN = 4
TRAITS = 2


def traits(text: Column) -> Column:
    """Estimated ``tokens`` of a text and its ``steps`` in two traits: repetition and word length."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.split(text, " ")
    step = lambda share: F.least(F.greatest(F.floor(share * STEPS), F.lit(0)), F.lit(STEPS - 1)).cast("int")
    return F.struct(
        F.ceil(F.octet_length(text) / BYTES_PER_TOKEN).alias("tokens"),
        F.array(step(F.size(F.array_distinct(words)) / F.size(words)), step(F.length(text) / F.size(words) / 15)).alias("steps"),
    )


def domain_shares(labelled: DataFrame, domains: list[str]):
    """A column function from trait steps to an array with the text's share in each domain.

    ``labelled`` has ``steps`` and ``domain``; it is counted into at most
    traits x steps x domains numbers. A domain without labelled texts, or an empty
    table, leaves equal counts of one.
    """
    rows = labelled.where(F.col("domain").isin(domains)).select("domain", F.posexplode("steps").alias("trait", "step"))
    counts = {(r["domain"], r["trait"], r["step"]): r["count"] for r in rows.groupBy("domain", "trait", "step").count().collect()}
    totals = {d: sum(n for (domain, trait, _), n in counts.items() if domain == d and trait == 0) for d in domains}
    everything = sum(totals.values())

    def evidence(domain: str, trait: int) -> Column:
        return F.array(*[
            F.lit(math.log((counts.get((domain, trait, step), 0) + 1) / (totals[domain] + STEPS))) for step in range(STEPS)
        ])

    def shares(steps: Column) -> Column:
        scores = [
            sum((F.get(evidence(d, trait), F.get(steps, F.lit(trait))) for trait in range(TRAITS)),
                F.lit(math.log((totals[d] + 1) / (everything + len(domains)))))
            for d in domains
        ]
        highest = F.greatest(*scores) if len(scores) > 1 else scores[0]
        odds = [F.exp(score - highest) for score in scores]
        return F.array(*[o / sum(odds[1:], odds[0]) for o in odds])

    return shares


def _rate(shares: Column, gaps: list[list[float]], min_rate: float) -> Column:
    """A document's rate after one projected gradient step for each of ``gaps``."""
    if not gaps:
        return F.lit(max(1.0, min_rate))
    steps = F.from_json(F.lit(json.dumps(gaps)), "array<array<double>>")

    def step(rate: Column, gap: Column) -> Column:
        slope = F.aggregate(F.zip_with(shares, gap, lambda s, g: s * g), F.lit(0.0), lambda total, x: total + x)
        return F.greatest(F.lit(float(min_rate)), rate - (slope + PULL * (rate - 1)) / (1 + PULL))

    return F.aggregate(steps, F.lit(max(1.0, min_rate)), step)


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], min_rate: float = 0.0) -> DataFrame:
    """``docs`` with ``tokens``, ``shares`` (by domain, in order of ``targets``), ``rate`` and ``copies``.

    ``labelled`` maps ``doc_id`` to ``domain``; ``targets`` gives each domain's part of
    the tokens. ``copies`` is the rate rounded up or down by a hash of the id, right
    on average. With ``min_rate`` 0 the total stays as it is; from 1 up every document
    stays and others are repeated until the parts are right.

    Null and empty texts have no tokens; labels that are null, unknown or repeated do
    no harm; an empty table gives an empty one. Added columns replace those of ``docs``
    with the same names; all others stay.
    """
    domains, weights = list(targets), [targets[d] / sum(targets.values()) for d in targets]
    known = stored(docs.select("doc_id", traits(F.col("text")).alias("t")).select("doc_id", "t.*"), "traits")
    marks = labelled.select("doc_id", F.col("domain").cast("string")).distinct()
    shares = domain_shares(known.join(marks, "doc_id").select("steps", "domain"), domains)
    # Documents with the same traits have the same shares and so the same rate.
    classes = known.groupBy("steps").agg(F.sum("tokens").alias("tokens")).coalesce(1)
    classes = stored(classes.select("steps", "tokens", shares(F.col("steps")).alias("shares")), "classes")

    def expected(rate: Column) -> list[float]:
        sums = classes.select([F.sum(F.col("tokens") * rate * F.get("shares", F.lit(i))) for i in range(len(domains))]).first()
        return [x or 0.0 for x in sums]

    now = expected(F.lit(1.0))
    total = sum(now)
    if min_rate > 0:
        total = max([min_rate * x / w for x, w in zip(now, weights) if w > 0], default=total)
    gaps: list[list[float]] = []
    while total > 0 and len(gaps) < MAX_ROUNDS:
        now = expected(_rate(F.col("shares"), gaps, min_rate))
        gap = [x / total - w for x, w in zip(now, weights)]
        gaps.append(gap)
        if max(map(abs, gap)) < TOLERANCE or len(gaps) > 1 and max(abs(a - b) for a, b in zip(*gaps[-2:])) < TOLERANCE:
            break  # met, or as near as the smallest rate allows

    # At most steps ** traits rows.
    rates = stored(classes.withColumn("rate", _rate(F.col("shares"), gaps, min_rate)), "rates").withColumnRenamed("tokens", "all")
    added = {"tokens", "shares", "rate", "copies"}
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    seen = docs.select(row, traits(F.col("text")).alias("t")).select("row", "t.tokens", "t.steps")
    rated = seen.join(F.broadcast(rates), "steps", "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added], "tokens", "shares", "rate", F.col("row")["doc_id"].alias("_lot")
    )
    lot = F.pmod(F.xxhash64("_lot", F.lit("mix")), F.lit(1 << 20)) / float(1 << 20)
    whole = F.floor("rate")
    return rated.withColumn("copies", (whole + (lot < F.col("rate") - whole).cast("int")).cast("int")).drop("_lot")
