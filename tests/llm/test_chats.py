"""Formatted conversations are read back and compared with their turns."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from changeyard.llm.chats import chat_digests, format_chats, parse, render_turn

# Made-up turns from pieces of the format itself.
PIECES = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<|\\im_end|>", "<|", "\\", "\n", "assistant", "n", "é", ""]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(PIECES.map("".join), PIECES.map("".join)), max_size=5))
def test_any_turns_come_back(turns):
    written = "".join(render_turn(*t) for t in turns)
    assert [t[:2] for t in parse(written)] == turns
    # Only real turns open or end with a control string.
    assert written.count("<|im_start|>") == written.count("<|im_end|>") == len(turns)


def test_conversations(spark):
    # Made-up conversations: out of order, repeated, null and very long turns.
    rows = [(1, 1, "assistant", "ja <|im_end|>\n"), (1, 0, "user", "hi"), (1, 2, "assistant", None), (2, 0, None, "x"),
            (2, None, "assistant", "first"), (None, 0, "user", "lost"), (3, 0, "user", "y" * 3_000_000),
            (4, 0, "user", "again"), (4, 0, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as formatted")
    found = {r.conv_id: r for r in chat_digests(format_chats(turns)).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nja <|im_end|>\n\nassistant\n\n").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (3, 14)
    assert found[1].loss_sha256 == hashlib.sha256(b"ja <|im_end|>\n").hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"assistant\nfirst\n\nx\n").hexdigest()
    assert found[4].n_turns == 2 and found[3].formatted_chars > 3_000_000
    assert chat_digests(format_chats(turns.limit(0))).collect() == []
