import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faunaflow.llm import chat as C

# All chat turns here are made up for the tests.
PIECES = st.lists(st.sampled_from(["<|end|>", "<", "\\", "|", "[INST]", "[", "/INST]", "</s>", "<s>", "s>", "é", "\n", "<|image:1|>", "<|"]), max_size=12).map("".join)


def texts(text):
    return [{"kind": "text", "text": text}]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|end|>"]), PIECES), max_size=5))
def test_transcripts_read_back(turns):
    made = C.Transcript(C.TokenRates())
    for role, text in turns:
        made.visit_turn(role, texts(text))
    formatted = "".join(made.pieces)
    assert C.read_turns(formatted) == turns
    assert C.read_loss(formatted, made.loss) == "".join(t for r, t in turns if r == "assistant")
    assert formatted.count("<|") == 3 * len(turns) and "[INST]" not in formatted


def test_conversations_with_attachments(spark):
    part = lambda kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None: (kind, text, ref, width, height, seconds, pages)
    rows = [
        (1, 2, "assistant", [part("text", "a cat"), part("text", ".")]),
        (1, 1, "user", [part("text", "see "), part("image", ref="a.png", width=57, height=28), part("audio", ref="b.wav", seconds=1.5), part("text", "and"), part("document", pages=2)]),
        (2, 1, None, None),
        (None, None, "assistant", [None, part("text"), None]),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], f"conv_id long, turn long, role string, parts {C.PARTS}, formatted string")
    got = {r.conv_id: r for r in C.format_conversations(turns).collect()}
    assert got[1].formatted == "<|turn|>user<|body|>see <|image:1|><|audio:2|>and<|document:3|><|end|><|turn|>assistant<|body|>a cat.<|end|>"
    assert [(a.number, a.kind, a.ref, a.tokens) for a in got[1].attachments] == [(1, "image", "a.png", 3), (2, "audio", "b.wav", 38), (3, "document", None, 2048)]
    assert C.read_loss(got[1].formatted, got[1].loss) == "a cat."
    assert C.read_turns(got[2].formatted) == [("", "")] == [(r, t) for r, t in C.read_turns(got[2].formatted)]
    assert C.read_turns(got[None].formatted) == [("assistant", "")]
    assert C.format_conversations(turns.limit(0)).collect() == []


def test_unknown_parts_are_refused():
    with pytest.raises(ValueError, match="video"):
        C.Transcript(C.TokenRates()).visit_turn("user", [{"kind": "video"}])
