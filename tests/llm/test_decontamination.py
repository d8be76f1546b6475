import random
import re

from faunaflow.llm.decontamination import contamination
from faunaflow.llm.selection import without

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, size=13):
    out = []
    for i, text in docs:
        found, hit, seen = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(size, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
            for at in range(len(found) - n + 1):
                if tuple(found[at : at + n]) in windows:
                    hit |= set(range(at, at + n))
                    seen.add(item)
        out.append((i, len(found), len(hit), tuple(sorted(str(x) for x in seen if x is not None)), bool(hit) and 20 * len(hit) >= len(found)))
    return sorted(out, key=str)


def made_up_tables():
    """Invented texts with passages of invented benchmark items, whole, cut, repeated and at the ends."""
    rng = random.Random(2)
    prose = lambda n: " ".join("É%d" % rng.randrange(60) if rng.random() < 0.3 else rng.choice("abcdef") for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([40, 30, 13, 12, 5, 2, 1, 25, 25])]
    items += [(9, items[0][1][:90]), (10, None), (11, "..."), (None, prose(20)), (3, items[3][1]), (12, "zz " * 20)]
    docs = [(0, None), (1, ""), (2, "zz " * 30), (2, "zz " * 30), (None, items[0][1]), (3, "!"), (4, prose(3000) + " " + items[1][1])]
    for i in range(60):
        passage = rng.choice(items[:9])[1].upper().replace(" ", rng.choice([" ", ", ", "\n"]))
        docs.append((10 + i, rng.choice(["", prose(rng.randrange(200))]) + " " + passage[rng.choice([0, 7]) :] + " " + rng.choice(["", prose(30), passage])))
    return docs, items


def test_hits_match_a_search_of_all_windows(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, rejected_id string, window int")
    for chosen in (items, [x for x in items if len(words(x[1])) > 5]):
        judged = contamination(table, spark.createDataFrame(chosen, "item_id long, text string")).cache()
        got = sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r.items), r.contaminated) for r in judged.collect()), key=str)
        assert got == expected(docs, chosen)
        clean = without(table, judged.filter("contaminated"))
        assert clean.columns == table.columns
        assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(r[0]) for r in got if not r[4])


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert contamination(docs.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit, r.contaminated) for r in contamination(docs, items.limit(0)).collect()] == [(2, 0, False)]
