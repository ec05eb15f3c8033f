"""Conversation repair against trying all edits, on small made-up conversations."""

import hashlib
import heapq
import random

from sentiment_engine.llm import conversation_repair as repair
from sentiment_engine.session import stored

NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
SCHEMA = "conv_id long, turn long, role string, text string, audit int, digest string"


def try_all(turns):
    """Least cost, then least edits in the alphabet, by looking at ever dearer edits of (role, text, fault)."""
    heap, done = [(0, "", 0, "start", ())], set()
    while True:
        cost, edits, i, place, out = heapq.heappop(heap)
        if i == len(turns) and place in ("start", "assistant"):
            return cost, edits, out
        if (i, place) in done:
            continue
        done.add((i, place))
        options = {k: v for k, v in NEXT[place].items() if k != "s"}
        for name in options.values():
            heapq.heappush(heap, (cost + 2, edits + "I", i, name, (*out, (name, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, place, out))
            if fault not in (repair.BLANK, repair.DUPLICATE):
                more = cost + (fault == repair.TRUNCATED)
                if role[:1] in NEXT[place]:
                    heapq.heappush(heap, (more, edits + "K", i + 1, NEXT[place][role[:1]], (*out, (role, text))))
                for name in options.values():
                    heapq.heappush(heap, (more + 2, edits + "R", i + 1, name, (*out, (name, text))))


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    for _ in range(3000):
        symbols = [rng.randrange(1, len(repair.SYMBOLS)) for _ in range(rng.randrange(14))]
        turns = [("x", "", repair.BLANK) if s == 1 else (repair.SYMBOLS[s][0], "", repair.TRUNCATED * repair.SYMBOLS[s][1]) for s in symbols]
        assert repair.cheapest_edits(bytes(symbols)) == try_all(turns)[:2]


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        last = text.strip(repair.WHITE_SPACE)[-1:]
        out.append(repair.BLANK if not last else repair.DUPLICATE if (role, text) in seen else repair.TRUNCATED if last not in ".!?" else 0)
        seen.add((role, text))
    return out


def test_repairs_conversations(spark):
    # Made-up turns with missing, repeated, unknown, blank and cut-off ones, one conversation very long.
    rng = random.Random(2)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No!", "Well ", " \n", "", None, "and then", "x" * 40 + "."]
    rows = [(c, rng.choice([t, t, t, None, 3]), rng.choice(roles[:3] * 4 + roles), rng.choice(texts)) for c in [*range(60), None] for t in range(c or 9)]
    rows += [(99, t, "user" if t % 2 else "assistant", f"{t} said." * (40_000 if t == 5 else 1)) for t in range(3000)]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    plans = stored(repair.plan_repairs(table), "test-plans")
    repaired = repair.apply_repairs(table, plans)
    got = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = dict(repair.digest_repairs(repaired).collect())
    plans = {r["conv_id"]: r for r in plans.collect()}
    assert plans.keys() == {r[0] for r in rows}
    for conv_id, plan in plans.items():
        own = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c == conv_id]
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        found = faults([t[1:] for t in own])
        cost, edits, out = try_all([(r, x, f) for (_, r, x), f in zip(own, found)])
        assert (plan["cost"], plan["audit"]) == (cost, edits)
        assert [plan["blank"], plan["duplicate"], plan["truncated"]] == [found.count(f) for f in (1, 2, 3)]
        assert plan["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        turns = [t for t, *_ in own if t is not None]
        assert plan["gaps"] == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert got.get(conv_id, []) == list(out)
        if out:
            assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    assert repair.plan_repairs(table.limit(0)).count() == 0
