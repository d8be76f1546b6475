import re
from collections import Counter, defaultdict

from faunaflow.llm.line_frequency import LineLimits, judge_documents, without_frequent_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def made_up_rows():
    """Invented pages: own words, a menu line on every page of one host, one page of nothing but shared lines."""
    own = lambda i: " ".join("é%dx%d" % (i, k) for k in range(60))
    rows = [(i, own(i) + "\nMenu | page %d  home\n" % i, "a") for i in range(6)]
    rows += [(10 + i, "Menu | page 1 home\n" + own(90 + i), "b") for i in range(2)]
    rows += [(20 + i, ("same words " * 3 + "x%d " % i) * 2 + own(70) + "\n\n" + own(71), "c") for i in range(5)]
    rows += [(30, None, "a"), (31, "", None), (32, "one\none\n \none", None), (None, own(3), None), (3, own(3), "a"), (3, own(3), "a")]
    return rows + [(40 + i, own(50), "copied") for i in range(9)]


def test_counts_and_verdicts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, source string, lines string")
    limits = LineLimits(documents=3, left=0.4)
    judged = judge_documents(docs, limits=limits).cache()
    got = judged.collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == Counter((i, *expected_counts(t)) for i, t, _ in rows)

    line = lambda x: " ".join(re.sub("[0-9]", "0", x.lower()).split())
    holders = defaultdict(set)
    for i, t, host in rows:
        for x in (t or "").split("\n"):
            holders[host, line(x)].add(i)
    gone = {(i, t, h): [k for k, x in enumerate((t or "").split("\n")) if line(x) and len(holders[h, line(x)]) > 3] for i, t, h in rows}
    assert Counter((r.doc_id, r.host, tuple(r.frequent_lines)) for r in got) == Counter((i, h, tuple(gone[i, t, h])) for i, t, h in rows)
    assert not any(r.kept for r in got if r.host == "copied")
    assert not any(r.kept for r in got if r.doc_id in (30, 31, 32))

    cleaned = without_frequent_lines(docs, judged)
    assert cleaned.columns == docs.columns
    texts = Counter((r.doc_id, r.text) for r in cleaned.collect())
    kept = {(r.doc_id, r.host) for r in got if r.kept}
    assert texts == Counter((i, "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i, t, h])) for i, t, h in rows if (i, h) in kept)


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
