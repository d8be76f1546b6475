import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from faunaflow.llm import conversation_repair as R

SPACE = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """All ways to edit a few rows, tried one by one: (cost, audit, repaired turns) of the best."""
    best = None

    def follow(i, cost, audit, out):
        nonlocal best
        for inserted in range(3 if i < len(rows) else 4):
            for roles in product(("user", "assistant"), repeat=inserted):
                now = cost + 5 * inserted, audit + "I" * inserted, out + [(r, "") for r in roles]
                if best and now[0] > best[0]:
                    continue
                if i == len(rows):
                    initials = "".join(r[:1] or "-" for r, _ in now[2])
                    if re.fullmatch("(s?(ua)+)?", initials) and (best is None or now[:2] < best[:2]):
                        best = now
                    continue
                role, text, fault = rows[i]
                follow(i + 1, now[0] + 2, now[1] + "D", now[2])
                if fault in ("", "truncated"):
                    more = 5 if fault else 0
                    follow(i + 1, now[0] + more, now[1] + "K", now[2] + [(role, text)])
                    for other in ("user", "assistant"):
                        follow(i + 1, now[0] + more + 1, now[1] + "R", now[2] + [(other, text)])

    follow(0, 0, "", [])
    return best


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        kept = text.rstrip(SPACE)
        out.append("blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def report(rows):
    """Plain version of a report, for rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda x: (x[0] is not None, x))
    found = faults([x[1:] for x in rows])
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, out = cheapest([(r, x, f) for (_, r, x), f in zip(rows, found)])
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def made_up_conversations():
    """Invented turns, few enough to try every repair."""
    pick = random.Random(3)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", None, ""], ["Yes.", "No!", "Why?", "cut off", " ", None, "Ünïcode. \n", "Yes."]
    return {i: [(pick.choice([0, 1, 2, 3, 5, 9, None]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 6))] for i in range(250)}


def test_same_repairs_as_trying_all(spark):
    conversations = made_up_conversations()
    rows = [(i, *row, "extra") for i, turns in conversations.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string").repartition(5)
    named = spark.createDataFrame([(i,) for i in [*conversations, 999, 999]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in R.repair_reports(turns, named).collect()}
    assert got == {i: report(turns) for i, turns in conversations.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    edits = defaultdict(list)
    for row in R.repaired_turns(turns).collect():
        edits[row.conv_id].append(row)
    assert {i: (sum(e.cost for e in x), "".join(e.edit[0].upper() for e in x)) for i, x in edits.items()} == {i: x[5:7] for i, x in got.items() if x[6]}


def test_decided_edits_leave_memory():
    """A long invented conversation: edits come while it is read, and each as soon as both roles lead to it."""
    read = 0

    def rows():
        nonlocal read
        for i in range(50_000):
            read += 1
            yield ("user", "assistant")[i % 2], "Yes.", "duplicate" if i % 1000 == 999 else ""

    behind = 0
    for i, _ in enumerate(R.cheapest_edits(rows())):
        behind = max(behind, read - i)
    assert read == 50_000 and behind < 1100


def test_undecided_conversations_of_any_length():
    """All turns by the user: whether the first is deleted depends on how many follow."""
    for n in (9_999, 10_000):
        audit = "".join(edits for edits, _ in R.cheapest_edits([("user", "Yes.", "")] * n))
        assert audit == ("D" if n % 2 else "") + "KR" * (n // 2)


def test_empty_table(spark):
    assert R.repair_reports(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
