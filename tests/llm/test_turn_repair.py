"""Repaired conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from tradelens.llm.turn_repair import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
BLANK = " \t\n\x0b\f\r"


def plain_repair(rows):
    """(cost, audit, repaired lines) of one conversation by trying every useful edit."""
    seen, faults = set(), []
    for _, role, text in rows:
        shown = (text or "").rstrip(BLANK)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        faults.append(fault)
        seen.add((role, text))

    def sound(initials):
        return re.fullmatch("(s?(ua)+)?", initials)

    best = None
    todo = [(0, 0, "", "", ())]
    limit = 3 * len(rows)  # deleting everything
    while todo:
        cost, at, initials, audit, lines = todo.pop()
        if cost > limit or not re.fullmatch("s?(ua)*u?", initials):
            continue
        if at == len(rows) and sound(initials) and (best is None or (cost, audit) < best[:2]):
            best = (cost, audit, lines)
        for role in ("user", "assistant"):
            todo.append((cost + 2, at, initials + role[0], audit + "I", (*lines, role + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            todo.append((cost + 3, at + 1, initials, audit + "D", lines))
            if faults[at] in (None, "truncated"):
                more = cost + (faults[at] == "truncated")
                if role and role[0] in "sua":
                    todo.append((more, at + 1, initials + role[0], audit + "K", (*lines, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    todo.append((more + 2, at + 1, initials + other[0], audit + "R", (*lines, f"{other}:{text}")))
    return best, faults


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role is not None, role or "", text is not None, text or "")


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "And", "", None, " \n", "Why? ", "Fine. Go on"]
    chats = {
        c: sorted(
            ((rng.choice([None, *range(6)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"t{i}.") for i in range(rng.randrange(1, 6))),
            key=order,
        )
        for c in range(120)
    }
    rows = [(c, *row) for c, chat in chats.items() for row in chat]
    rng.shuffle(rows)
    found = {r.conv_id: r for r in summarise_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found.keys() == chats.keys()
    for conv, chat in chats.items():
        (cost, audit, lines), faults = plain_repair(chat)
        got = found[conv]
        assert (got.cost, got.audit) == (cost, audit), chat
        assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest(), chat
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        turns = {t for t, _, _ in chat if t is not None}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        pairs = [(a[1] or " ")[:1] + (b[1] or " ")[:1] for a, b in zip(chat, chat[1:])]
        assert got.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_state_is_carried_over_batches(spark, batch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    rows = [(7, t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(2000) if t % 500 != 3]
    try:
        spark.conf.set(setting, batch)
        got = summarise_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(got) == 1 and got[0].gaps == 4 and got[0].illegal == 4 and got[0].cost == 8
    assert got[0].audit.count("I") + got[0].audit.count("R") == 4


def test_repaired_rows_and_odd_inputs(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (None, 0, "user", "lost."), (2, None, None, None)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", edit string, number int")
    repairs = repair_turns(df)
    kept = repairs.where("edit != 'D' and conv_id = 1").orderBy("number", "part").collect()
    assert [(r.edit, r.role, r.text) for r in kept] == [
        ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Hi."), ("I", "assistant", "")
    ]
    assert [r.edit for r in repairs.where("conv_id = 2").collect()] == ["D"]
    assert repairs.where("conv_id is null").isEmpty()
    assert summarise_repairs(repair_turns(df.where("conv_id > 5"))).isEmpty()
