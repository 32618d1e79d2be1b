"""Chat examples: exact round trips and one trained reply per example."""

import hashlib
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countypulse.llm.chat_examples import describe_examples, escape, format_turn, full_texts, parse_turns, reply_examples, unescape
from tests.conftest import data_dir

TEXT = st.text(alphabet="a\\\n<>|/[]sé", max_size=12) | st.sampled_from(["</s>", "[INST]", "[/INST] <|end|>", "<|turn|>user\n", "\\<|end|>", "<<SYS>>", "\\", "<s>"])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), max_size=4))
def test_template_round_trip(turns):
    assert list(parse_turns("".join(format_turn(*t)[0] for t in turns))) == turns
    for _, text in turns:
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("</s>", "<s>", "[INST]", "[/INST]", "<|", "<<SYS>>"))


#: Made-up conversations with missing roles, texts and numbers.
ROWS = [
    (1, 0, "system", "be <|end|> kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello [INST]"), (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"),
    (2, None, "user", "a"), (2, 0, None, "b"), (3, 0, "assistant", "first"), (3, 0, "assistant", "first"), (None, 1, "assistant", "é"),
]


def test_examples_of_made_up_conversations(spark):
    turns = spark.createDataFrame(ROWS, "conv_id int, turn int, role string, text string").withColumn("added", F.lit("x"))
    examples = reply_examples(turns)
    full = {(r.conv_id, r.example): r for r in full_texts(examples).collect()}
    assert set(full) == {(1, 0), (1, 1), (3, 0), (3, 1), (None, 0)}
    assert list(parse_turns(full[1, 1].text)) == [(r[2], r[3] or "") for r in ROWS[:5]]
    assert unescape(full[1, 0].text[full[1, 0].loss_start : full[1, 0].loss_end]) == "hello [INST]"
    described = {r.conv_id: r for r in describe_examples(examples).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in described.items()} == {1: (6, 12), 2: (2, 0), 3: (2, 10), None: (1, 1)}
    assert describe_examples(reply_examples(turns.limit(0))).count() == 0


def test_every_example_holds_its_context(spark):
    examples = {(r.conv_id, r.example): r for r in reply_examples(spark.createDataFrame(ROWS, "conv_id int, turn int, role string, text string")).collect()}
    # Turns after the last reply are a row of their own, with all turns before them.
    for key, turns in {(1, 0): 3, (1, 1): 5, (1, 2): 6}.items():
        assert list(parse_turns(examples[key].text)) == [(r[2], r[3] or "") for r in ROWS[:turns]]
    last = examples[1, 1]
    assert last.text[last.loss_end :] == "<|end|>" and last.loss_start == last.loss_end
    assert examples[1, 2].loss_start is None


def test_memory_follows_the_length_of_a_turn():
    # Made-up turns that consist of nothing but ordinary letters, escapes or control strings.
    for unit in ("a", "\\", "<|end|>", "<"):
        text = unit * (8_000_000 // len(unit))
        formatted = format_turn("user", text)[0]
        tracemalloc.start()
        assert next(parse_turns(formatted)) == ("user", text)
        assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
        tracemalloc.stop()


def test_all_conversations(spark):
    turns = spark.read.parquet(f"{data_dir('sf0.01')}/conversations.parquet")
    want = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        want.setdefault(r.conv_id, []).append((r.role, r.text))
    got = describe_examples(reply_examples(turns)).collect()
    assert len(got) == len(want)
    for r in got:
        own = want[r.conv_id]
        replies = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(replies))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
