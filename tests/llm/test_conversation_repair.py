"""Repaired conversations against an exhaustive search of their edits."""

import hashlib
import random

from coursesight.llm.conversation_repair import _AT_END, costs_before, fixed_up, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn int, role string, text string, edit string, step string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(messages):
    """(fault counts, illegal pairs, cost, letters, digest) of messages in order, by keeping the best way into each state."""
    ways, seen, faults, previous, illegal = {"": (0, "", ())}, set(), [], None, 0

    def better(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    def with_insertions(ways):
        for _ in range(3):
            for state, (cost, letters, said) in list(ways.items()):
                better(ways, AFTER[state], (cost + 2, letters + "I", (*said, NAMES[AFTER[state]] + ":")))
        return ways

    for role, text in messages:
        role, text = role or " ", text if text is not None else " "
        end = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        initial, later = role[:1], {}
        illegal += previous is not None and previous + initial not in ("su", "ua", "au")
        previous = initial
        for state, (cost, letters, said) in with_insertions(ways).items():
            better(later, state, (cost + 3, letters + "D", said))
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            if (state, initial) in {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}:
                better(later, initial, (cost + extra, letters + "K", (*said, f"{role}:{text}")))
            better(later, AFTER[state], (cost + 2 + extra, letters + "R", (*said, f"{NAMES[AFTER[state]]}:{text}")))
        ways = later
    ends = with_insertions(ways)
    cost, letters, said = min((ends[s] for s in ("", "a") if s in ends), key=lambda way: way[:2])
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, letters, hashlib.sha256("\n".join(said).encode()).hexdigest())


def conversations():
    """Made-up messages: short conversations of every kind, and one that spans many partitions."""
    chance = random.Random(11)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "cut", " ", "", None, "Why? ", "..."]
    rows = [(c, turn, chance.choices(roles, [5, 5, 1, 1, 1])[0], chance.choice(texts) if chance.random() < .4 else f"Line {turn} of {c}.", "x", "y")
            for c in range(60) for turn in range(chance.randint(1, 9))]
    for turn in range(4000):  # long sound stretches carry costs far, damaged ones do not
        role = ("user", "assistant")[turn % 2] if turn % 1000 < 900 else chance.choice(roles)
        rows.append((99, turn, role, f"Part {turn}." if turn % 37 else "Same again.", None, None))
    return rows + [(None, 1, "user", "No conversation.", None, None), (98, None, "user", "No turn.", None, None)]


def test_repairs_are_the_cheapest(spark):
    rows = conversations()
    given = spark.createDataFrame(rows, SCHEMA).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.conv_id: tuple(r[2:]) for r in summarise_repairs(repair_conversations(given)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for conv in {row[0] for row in rows}:
        want[conv] = cheapest([(role, text) for c, _, role, text, *_ in rows if c == conv])
    assert got == want


def test_repeated_rows_and_missing_turns(spark):
    rows = [(1, 3, "user", "Twice.", None, None)] * 3 + [(1, 7, "assistant", "Once.", None, None)]
    found, = summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert (found.gaps, found.duplicate, found.audit) == (3, 2, "KDDK")


def test_fix_up_gives_the_costs_of_a_full_rerun():
    chance = random.Random(3)
    for _ in range(300):
        codes = "".join(chance.choices("suaoSUAOx", k=chance.randint(1, 12)))
        after = costs_before("".join(chance.choices("suaxo", k=4)), _AT_END)
        assert fixed_up(codes, _AT_END, after, costs_before(codes, _AT_END)) == costs_before(codes, after)


def test_no_messages(spark):
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
