"""Conversation repair against an exhaustive search of all edits, on turns made up for these tests."""

import hashlib
import random
import re

from mergeyard.llm.turn_repair import chat_digests, cheapest_repair, repair_chats


def plain_repair(roles, faults, most):
    """The least (cost, edits) of all that cost up to ``most``."""
    found = []

    def edit(at, cost, edits, made):
        if cost > most:
            return
        if at == len(roles):
            if re.fullmatch("(s?(ua)+)?", made):
                found.append((cost, edits, made))
        else:
            edit(at + 1, cost + 3, edits + "D", made)
            if faults[at] not in "bd":
                cut = faults[at] == "t"
                edit(at + 1, cost + cut, edits + "K", made + roles[at])
                for role in "ua":
                    edit(at + 1, cost + cut + 2, edits + "R", made + role)
        for role in "ua":
            edit(at, cost + 2, edits + "I", made + role)

    edit(0, 0, "", "")
    return min(found)


def test_repairs_match_an_exhaustive_search():
    rng = random.Random(1)
    cases = [("".join(rng.choices("uuaas-", k=n)), "".join(rng.choices("----tbd", k=n))) for n in (0, 1, 2, 3, 4, 5) for _ in range(60)]
    for roles, faults in [*cases, ("s", "-"), ("s", "t"), ("ssu", "---"), ("uuuu", "----")]:
        cost, audit, turns = cheapest_repair(roles, faults)
        assert (cost, audit, "".join(role for _, role in turns)) == plain_repair(roles, faults, cost), (roles, faults)


def test_long_conversations_take_a_few_steps_per_turn():
    rng = random.Random(1)
    roles, faults = "".join(rng.choices("uas", k=100_000)), "".join(rng.choices("-tbd", k=100_000))
    cost, audit, turns = cheapest_repair.__wrapped__(roles, faults)
    assert re.fullmatch("s?(ua)+", "".join(role for _, role in turns)) and len(audit) >= 100_000 and cost > 0


def test_faults_counts_and_repaired_texts(spark):
    turns = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", " \n"), (1, 5, "user", "and then "), (1, 6, "user", "Yes! \t"),
             (None, None, None, None), (None, 3, "assistant", "Fine."), (2, None, "system", "Be kind."), (2, 0, "user", "É?"), (2, 1, "assistant", "So…")]
    df = spark.createDataFrame(turns, "chat bigint, turn bigint, role string, text string").selectExpr("*", "1 as at", "2 as place")
    repairs = repair_chats(df)
    assert {r.chat: tuple(r)[1:] for r in repairs.chats.collect()} == {
        1: (3, 1, 1, 1, 2, 3 * 3 + 2, "KDDDR"), None: (0, 1, 0, 0, 1, 3 + 2, "DIK"), 2: (0, 0, 0, 1, 0, 1, "KKK")}
    lines = {}
    for r in sorted(repairs.turns.collect(), key=lambda r: r.place):
        lines.setdefault(r.chat, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["user:Hi.", "assistant:Yes! \t"], None: ["user:", "assistant:Fine."],
                     2: ["system:Be kind.", "user:É?", "assistant:So…"]}
    assert {r.chat: r.digest for r in chat_digests(repairs.turns).collect()} == {
        chat: hashlib.sha256("\n".join(part).encode()).hexdigest() for chat, part in lines.items()}
    assert repair_chats(df.limit(0)).chats.collect() == [] == chat_digests(repair_chats(df.limit(0)).turns).collect()
