"""Conversation repair against a plain search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

from caseworks.llm.conversation_repair import repaired

SCHEMA = "conv_id long, turn long, role string, text string"
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def plain(rows):
    """The result for sorted (turn, role, text) rows, by a search of cheapest paths with their edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        found = VISIBLE.findall(text)
        faults.append("blank" if not found else "duplicate" if (role, text) in seen
                      else "truncated" if found[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, turns = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        # The end of the roles says which turns may follow.
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [("I", 3, at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append(("D", 4, at + 1, None, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                steps += [("K", more, at + 1, role, text)] + [("R", 3 + more, at + 1, r, text) for r in ("user", "assistant")]
        for edit, price, then, role, text in steps:
            after = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("(s?(ua)*u?)?", after):
                heapq.heappush(heap, (cost + price, audit + edit, then, after,
                                      turns if role is None else turns + (f"{role}:{text}",)))
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(turns).encode()).hexdigest())


def expected(rows):
    groups = {}
    for conv_id, turn, role, text in rows:
        groups.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    return {conv_id: plain(sorted(group, key=key)) for conv_id, group in groups.items()}


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    rows = []
    for conv_id in range(400):
        turn = rng.randrange(3)
        for _ in range(rng.randint(1, 14)):
            turn += rng.choice([0, 1, 1, 1, 1, 2])
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Hello.", "Yes!", "Why? ", "cut off", "né.\n", "é", " \t", "", None, f"{rng.random()}."])
            rows.append((conv_id, turn if rng.random() < 0.95 else None, role, text))
    got = {r[0]: tuple(r)[1:] for r in repaired(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == expected(rows)


def test_long_conversation_of_long_texts(spark):
    # Made-up turns; their texts exceed what a task keeps in memory.
    rows = [(1, i, ["user", "assistant"][i % 2 ^ (i % 97 == 0)], f"{i} " + "word " * 600 + ".") for i in range(3000)]
    rows += [(2, 0, "user", "long text " * 300_000 + ".")]
    got = {r[0]: tuple(r)[1:] for r in repaired(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[2] == plain([(0, "user", rows[-1][3])])
    assert got[1][:4] == (0, 0, 0, 0) and len(got[1][6]) >= 3000
    short = [(1, t, role, text[:5] + ".") for _, t, role, text in rows[:-1]]
    assert {r.audit for r in repaired(spark.createDataFrame(short, SCHEMA)).collect()} == {got[1][6]}


def test_conversations_without_rows_empty_tables_and_extra_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", True, 1), (1, 1, "assistant", "Hi.", False, 2)],
                                  SCHEMA + ", is_row boolean, fault int")
    ids = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repaired(turns, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Hi.").hexdigest()),
                   5: nothing, None: nothing}
    assert repaired(turns.where("false")).count() == 0
