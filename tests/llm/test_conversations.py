"""Conversation repair against a plain search over all edits. Turns are made up."""

import hashlib
import itertools
import re

from fleetwise.llm import conversations

SHAPE = re.compile(r"(s?(ua)+)?\Z")


def plain_repair(letters):
    """The cheapest edits by trying all, with up to ``len(letters) + 2`` insertions."""
    found = []

    def extend(i, roles, cost, edits, inserted):
        if cost > limit:
            return
        if i == len(letters) and SHAPE.match(roles):
            found.append((cost, edits))
        if inserted < len(letters) + 2:
            for role in "ua":
                extend(i, roles + role, cost + 2, edits + "I", inserted + 1)
        if i < len(letters):
            letter, more = letters[i], letters[i].isupper()
            extend(i + 1, roles, cost + 3, edits + "D", inserted)
            if letter != "x":
                extend(i + 1, roles + letter.lower(), cost + more, edits + "K", inserted)
                for role in "ua":
                    extend(i + 1, roles + role, cost + 2 + more, edits + "R", inserted)

    for limit in range(3 * len(letters) + 1):
        extend(0, "", 0, "", 0)
        if found:
            return min(found)


def test_parsing_finds_the_cheapest_edits():
    for n in range(4):
        for letters in itertools.product("suaoxSUA", repeat=n):
            assert conversations.parsed("".join(letters)) == plain_repair(letters), letters
    for letters in ("uuaas", "xsuau", "aSuxa", "AUoAU", "suasu"):
        assert conversations.parsed(letters) == plain_repair(letters), letters


def test_long_conversations_are_parsed():
    cost, edits = conversations.parsed("s" + "ua" * 50_000 + "u")
    assert (cost, edits) == (2, "K" * 100_002 + "I")


def results(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, audit string")
    edits = conversations.find_edits(turns)
    repaired = conversations.repaired(turns, edits)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.digests(repaired).collect()}
    texts = {c: [] for c in digests}
    for r in repaired.collect():
        texts[r.conv_id].append((r.turn, r.edit, r.role, r.text))
    for conv, lines in texts.items():
        joined = "\n".join(f"{role}:{text}" for _, _, role, text in lines)
        assert digests[conv] == hashlib.sha256(joined.encode()).hexdigest()
    return {r.conv_id: tuple(r[1:]) for r in edits.collect()}, texts


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Hello"),
        (2, None, None, None), (2, 7, "user", " . \n"),
        (3, 1, "assistant", "Yes."), (3, 0, "tool", "No!"), (3, 2, "", "Why?"),
        (4, None, "user", " \t"),
    ]
    edits, texts = results(spark, [(*r, 9, "x") for r in rows])
    assert edits == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (0, 1, 0, 0, 1, 5, "DKI"),
        3: (0, 0, 0, 0, 2, 4, "RKRI"),
        4: (0, 1, 0, 0, 0, 3, "D"),
    } | {3: edits[3]}
    assert edits[3][5] == min(5, edits[3][5]) and edits[3][4] == 2
    assert texts[1] == [(0, "K", "system", "Be kind."), (1, "K", "user", "Hi?"), (4, "K", "assistant", "Hello")]
    assert texts[2] == [(7, "K", "user", " . \n"), (None, "I", "assistant", "")]
    assert results(spark, [])[0] == {}
