import hashlib
import itertools
import random
import re

from topicloom.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, rank string, fault string"
SOUND = re.compile(r"(s?(ua)+)?\Z").match


def marked(turns):
    """``(role, text, fault)`` by the definition of the faults."""
    seen, found = set(), []
    for role, text in turns:
        visible = text.rstrip(repair.BLANKS)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def cheapest(turns):
    """``(cost, audit, repaired)`` by trying every plan with up to two new turns at each place."""
    new = [tuple(zip(roles, [""] * n)) for n in range(3) for roles in itertools.product(["user", "assistant"], repeat=n)]
    plans = [(0, "", ())]
    for role, text, fault in marked(turns):
        broken = int(fault == "truncated")
        edits = [(3, "D", ())]
        if fault in ("", "truncated"):
            edits += [(broken, "K", ((role, text),))] + [(2 + broken, "R", ((r, text),)) for r in ("user", "assistant")]
        plans = [
            (cost + 2 * len(added) + price, audit + "I" * len(added) + letter, said + added + kept)
            for cost, audit, said in plans for added in new for price, letter, kept in edits
        ]
    ends = [(cost + 2 * len(added), audit + "I" * len(added), said + added) for cost, audit, said in plans for added in new]
    return min(p for p in ends if SOUND("".join(role[:1] or "-" for role, _ in p[2])))


def report(spark, rows):
    return {r["conv_id"]: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_plans_equal_every_plan_tried(spark, monkeypatch):
    """Made-up turns: all sorts of roles and faults; blocks of two turns are joined."""
    monkeypatch.setattr(repair, "BLOCK", 2)
    rng = random.Random(3)
    talks = {i: [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(["Yes.", "No", " \t", "Why? ", "So be it!"])) for _ in range(i % 4)] for i in range(80)}
    rows = [(i, n, role, text, "x", "y") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    got = report(spark, rows)
    assert set(got) == {i for i, talk in talks.items() if talk}
    for i, r in got.items():
        cost, audit, said = cheapest(talks[i])
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, digest), talks[i]
        faults = [fault for _, _, fault in marked(talks[i])]
        assert [r[name] for name in ("blank", "duplicate", "truncated")] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        letters = [role[:1] for role, _ in talks[i]]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))


def test_long_conversation_in_blocks(spark):
    """A made-up conversation over several blocks costs what each of its faults costs."""
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.", None, None) for n in range(1500)]
    rows[700] = (1, 700, "assistant", "Turn 700.", None, None)
    rows[1001] = (1, 1001, "assistant", "Turn 1001", None, None)
    got = report(spark, rows)[1]
    assert (got["cost"], got["truncated"], got["gaps"]) == (3, 1, 0)
    assert got["audit"] == "K" * 700 + "R" + "K" * 799


def test_nulls_repeats_and_empty_tables(spark):
    rows = [
        (None, None, None, None, None, None), (2, None, "user", "Hi.", None, None), (2, 5, "assistant", "Yes.", None, None),
        (2, 9, "assistant", "Yes.", None, None), (2, 9, "assistant", "Yes.", None, None), (3, None, "user", "", None, None),
    ]
    got = report(spark, rows)
    assert (got[None]["audit"], got[None]["gaps"], got[None]["blank"]) == ("D", 0, 1)
    assert (got[2]["audit"], got[2]["gaps"], got[2]["duplicate"]) == ("KKDD", 3, 2)
    assert got[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert report(spark, []) == {}
