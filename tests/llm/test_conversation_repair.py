"""Conversation repair against a plain search over all edits. All conversations here are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

from starmart.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
SOUND = re.compile("(s?(ua)+)?")
SPACE = " \t\n\x0b\f\r"


def plain_faults(turns):
    """The first fault of each ``(role, text)``: blank, duplicate, truncated or None."""
    out = []
    for i, (role, text) in enumerate(turns):
        held = text.rstrip(SPACE)
        out.append("blank" if not held else "duplicate" if (role, text) in turns[:i] else "truncated" if held[-1] not in ".!?" else None)
    return out


def plain_repair(turns):
    """Least cost, first audit in ASCII order and turns, by trying edits in order of cost, then of their letters."""
    faults = plain_faults(turns)
    todo = [(0, "", 0, ())]
    while todo:
        cost, audit, at, made = heapq.heappop(todo)
        initials = "".join(role[:1] or "-" for role, _ in made)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, audit, list(made)
        if initials and not re.fullmatch("s?(ua)*u?", initials):
            continue
        new = "assistant" if initials.endswith("u") else "user"
        heapq.heappush(todo, (cost + 5, audit + "I", at, (*made, (new, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(todo, (cost + 2, audit + "D", at + 1, made))
            if faults[at] in (None, "truncated"):
                extra = 5 if faults[at] else 0
                heapq.heappush(todo, (cost + extra, audit + "K", at + 1, (*made, (role, text))))
                heapq.heappush(todo, (cost + extra + 1, audit + "R", at + 1, (*made, (new, text))))
    raise AssertionError("no repair")


def as_letters(turns):
    fault = {None: 0, "truncated": 1, "blank": 2, "duplicate": 3}
    return "".join(chr(ord("a") + 4 * max(0, "-sua".find(role[:1] or "-")) + fault[f]) for (role, _), f in zip(turns, plain_faults(turns), strict=True))


def as_audit(steps):
    return "".join(steps).translate(str.maketrans("uaUA", "IIRR"))


def test_edits_are_the_cheapest_and_first_in_order():
    choices = [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes!"), ("user", "cut"), ("assistant", "off"), ("user", " "), ("tool", "Ran?")]
    for n in range(5):
        for turns in itertools.product(choices, repeat=n):
            if n < 4 or random.Random(str(turns)).random() < 0.2:
                if n:
                    cost, steps = cheapest_edits(as_letters(list(turns)))
                    assert (cost, as_audit(steps)) == plain_repair(list(turns))[:2], turns


def test_blocks_of_a_long_conversation_give_the_same_edits():
    one = as_letters([("user", "Hi."), ("assistant", "Yes!")])
    cost, steps = cheapest_edits(one * 5_000 + one[0])
    assert cost == 2 and sorted(as_audit(steps)) == ["D"] + ["K"] * 10_000 and steps[-1] == "D"


def test_tables_equal_the_plain_repair(spark):
    rng, rows = random.Random(4), []
    texts = ["Hello.", "What now?", "It stops", "", " \t", "Ünïcode!", "line\nbreak.", "x" * 2_000 + "."]
    for conv in [None, *range(60)]:
        for _ in range(rng.randrange(1, 6)):
            rows.append((conv, rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(["user", "assistant", "system", None, "", "tool"]), rng.choice([*texts, None]), "other"))
    rows += [(99, 3, "user", "Twice.", "other")] * 3
    report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(turns).collect()}
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        mine = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv))
        plain = [(role, text) for _, _, role, text in mine]
        faults, numbers = plain_faults(plain), {t for held, t, _, _ in mine if held}
        cost, audit, made = plain_repair(plain)
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(plain)]
        assert (r.cost, r.audit) == (cost, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        text = "\n".join(f"{role}:{t}" for role, t in made)
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_no_turns_give_no_conversations(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and conversation_digests(turns).collect() == []
