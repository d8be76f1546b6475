import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np

from faunaflow.llm import text as T
from faunaflow.llm.periodic_runs import periodic_runs, run_digest, runs_of


def plain_runs(words, least, rounds):
    """Every period tried at every place."""
    n, found = len(words), {}
    for q in range(1, n // rounds + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, rounds * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_up_texts():
    """Invented words in random order, in rounds, in rounds of rounds, and one of them alone."""
    pick = random.Random(11)
    texts = []
    for i in range(400):
        words = [pick.choice("abcdefgh"[: 1 + i % 8]) for _ in range(pick.randrange(60))]
        for _ in range(i % 4):
            at, size = pick.randrange(len(words) + 1), pick.randrange(1, 9)
            part = words[at : at + size] or ["é"]
            words[at:at] = part * pick.randrange(2, 12)
        texts.append(words)
    return texts + [["a"] * 500, ["a", "b"] * 300 + ["a", "c"] * 200, [str(i // 2) for i in range(900)]]


def test_same_runs_as_trying_every_period():
    texts = made_up_texts()
    names = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    for least, rounds in ((24, 3), (2, 2), (7, 4)):
        runs = runs_of(np.array([names[w] for t in texts for w in t]), offsets, least, rounds)
        got = list(zip(runs.start.tolist(), runs.length.tolist(), runs.period.tolist()))
        assert got == [(a + int(o), n, q) for t, o in zip(texts, offsets) for a, n, q in plain_runs(t, least, rounds)]


def expected(doc_id, text):
    words = plain_words(text or "")
    runs = plain_runs(words, 24, 3)
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    numbers = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (doc_id, len(runs), *numbers, sha("".join("%d,%d,%d\n" % r for r in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))


def plain_words(text):
    return [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]


def test_digests_of_odd_texts(spark):
    rows = [(i, (" ", "\n\t", " \x0b ")[i % 3].join(words)) for i, words in enumerate(made_up_texts())]
    rows += [(-1, None), (-2, ""), (-3, " \n "), (None, "one word only " * 30), (5, "x"), (5, "x"), (-4, "long text " * 40_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    short = [r for r in rows if r[0] != -4]
    got = Counter(map(tuple, run_digest(periodic_runs(docs)).collect()))
    long = [r for r in got if r[0] == -4]
    assert Counter({r: n for r, n in got.items() if r[0] != -4}) == Counter(expected(*r) for r in short)
    assert [r[1:6] for r in long] == [(1, 0, 80_000, 2, 40_000_000)] and long[0][7] == hashlib.sha256(b"long text").hexdigest()


def test_empty_table(spark):
    assert run_digest(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []


def test_words_made_to_collide_stay_apart():
    """The Thue-Morse sequence over a and b and its complement have equal polynomial hashes modulo a power of two."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer((word + other + word).encode(), np.uint8)
    starts = np.arange(3) * 2048
    assert T.codes(data, starts, starts + 2048).tolist() == [0, 1, 0]
