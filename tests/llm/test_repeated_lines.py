import random
from collections import Counter, defaultdict

import numpy as np

from faunaflow.llm.repeated_lines import SeenLines, holds, repeated_lines_removed

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected(rows):
    """Plain version: which lines of which documents stay."""
    holders = defaultdict(set)
    order = lambda i: (i is None, i)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)], key=order) == i]
        out[i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def test_same_lines_as_a_plain_version(spark):
    """Invented lines: short and long, shared, indented, in other letter case, beyond ASCII, repeated within a text."""
    pick = random.Random(5)
    lines = ["", " ", "short", "exactly 10", "nine char", "ÉÉÉÉÉÉÉÉÉ", "ÉÉÉÉÉÉÉÉÉÉ", "éééééééééé"] + [f"Shared line number {i}" for i in range(30)]
    spaced = lambda x: pick.choice(["", " ", "\t\r"]) + pick.choice([x, x.upper() if x.isascii() else x]) + pick.choice(["", "\x0b "])
    rows = [(i, "\n".join(spaced(pick.choice(lines + [f"only in {i}, {pick.random()}"] * 20)) for _ in range(pick.randrange(12)))) for i in range(300)]
    rows += [(i, "A footer that every page holds") for i in range(300, 700)]
    rows += [(701, None), (702, ""), (None, "without a number\nShared line number 3"), (None, "without a number"), (5, "Shared line number 3\nsecond row of five")]
    rows += [(703, "\n".join(f"line {i} of a long text" for i in range(30_000))), (704, "line 7 of a long text\n" * 3)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, gone string, n_lines int").repartition(7)
    got = repeated_lines_removed(docs)
    assert got.select("document.*").columns == docs.columns
    assert Counter((r.document.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in got.collect()) == expected(rows)


def test_empty_table(spark):
    assert repeated_lines_removed(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filters_miss_no_repeated_line():
    """Also when they are far too small, and when a repeat is split over two parts."""
    draw = np.random.default_rng(1)
    for words in (4, 4096):
        hashes = draw.integers(0, 2**64, 5000, dtype=np.uint64)
        whole = SeenLines(words)
        for part in (hashes[:3000], hashes[2500:]):
            seen = SeenLines(words)
            seen.add(np.arange(len(part)), part)
            seen.add(np.arange(100), part[:100])
            whole.merge(seen.once, seen.again)
        assert holds(whole.again, hashes[2500:3000]).all() and holds(whole.again, hashes[:100]).all()
    assert holds(whole.again, hashes[3100:]).mean() < 0.1
