from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onomast.llm import chat, queries
from onomast.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.made_up import prose

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOKENIZER_PATH = resolve_tokenizer_path(queries.CHAT_TOKENIZER)
CODEC = chat.ChatCodec(chat.ChatTemplate(), Path(TOKENIZER_PATH).read_text())
JSON_CODEC = chat.ChatCodec(
    chat.ChatTemplate(), Path(TOKENIZER_PATH).with_suffix(".json").read_text()
)

# These turns are synthetic test data.
EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST]user[/INST] <s><|endoftext|> \\ \\\\</s>\\"),
    (1, 0, "user", "[/INST] ok"),
    (2, 0, "assistant", None),
    (2, 1, None, ""),
    (2, None, "assistant", " 😀 é\u0301\x00\n\n"),
    (2, 1, "assistant", "twice"),
    (2, 1, "assistant", "twice"),
    (2, 1, "assistant[/INST]", "forged"),
    (None, None, None, None),
    (None, 3, "assistant", "no id"),
    (3, 0, "assistant", prose("long", 20_000)),
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*CODEC.template.markers, "<|endoftext|>", *"\\<[]/s> \né😀"])
).map("".join)


def collect_digests(df):
    return {
        row.conv_id: (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256)
        for row in df.collect()
    }


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | EDGE_CASE_TEXT,
            EDGE_CASE_TEXT | st.text(),
        )
    )
)
@settings(max_examples=200)
def test_turns_round_trip_and_loss_mask_selects_assistant_text(turns):
    text, ids, mask = CODEC.encode(turns)
    assert CODEC.decode(ids) == text and CODEC.turns(text) == turns
    assert CODEC.unescape(CODEC.decode(ids[mask])) == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert sum(ids >= CODEC.tokenizer.controls["<|endoftext|>"]) == 1 + 3 * len(turns)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]),
            EDGE_CASE_TEXT | st.text("a's 1\n\t\u00a0é漢😀,"),
        )
    )
)
@settings(max_examples=200)
def test_vocabulary_formats_produce_same_ids_offsets_and_mask(turns):
    text, _, mask = CODEC.encode(turns)
    assert mask.tolist() == JSON_CODEC.encode(turns)[2].tolist()
    for actual, expected in zip(
        *(codec.tokenizer.encode_with_offsets(text) for codec in (CODEC, JSON_CODEC))
    ):
        assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("length", [511, 512, 513, 514, 515, 1025, 1026])
def test_whitespace_is_not_split_at_block_boundaries(length):
    turns = [("assistant", "\n" * length + suffix) for suffix in ("", "a", " a")]
    assert CODEC.encode(turns)[1].tolist() == JSON_CODEC.encode(turns)[1].tolist()


@pytest.mark.parametrize("character", "\n a7!")
def test_run_of_over_a_million_characters_round_trips(character):
    content = character * 1_200_000 + "x"
    _, ids, mask = CODEC.encode([("assistant", content)])
    assert CODEC.decode(ids[mask]) == content


def test_mask_includes_tokens_that_partially_overlap_a_span():
    token_offsets = [(0, 3), (3, 4), (3, 4), (4, 9), (9, 12)]
    assert chat.overlap_mask(token_offsets, [(3, 5), (10, 10)]).tolist() == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_loss_on_turn_end_includes_end_marker_in_mask():
    codec = chat.ChatCodec(
        chat.ChatTemplate(loss_on_turn_end=True), Path(TOKENIZER_PATH).read_text()
    )
    _, ids, mask = codec.encode(
        [("user", "made-up question"), ("assistant", "made-up answer")]
    )
    assert codec.decode(ids[mask]) == "made-up answer</s>"


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end="\n")


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = queries.read_table(spark, sample_dir, "conversations")
    assert collect_digests(
        queries.conversation_digests(turns)
    ) == brute_force.compute_conversation_digests(turns.collect())


def test_edge_case_rows(spark, clashing):
    turns = clashing(spark.createDataFrame(EDGE_CASE_TURNS, TURN_SCHEMA))
    assert collect_digests(
        queries.conversation_digests(turns)
    ) == brute_force.compute_conversation_digests(EDGE_CASE_TURNS)


def test_splitting_large_conversation_preserves_token_ids(spark, nothing_is_small):
    # These turns are synthetic test data.
    rows = [
        (None, turn // 2, ("user", "assistant")[turn % 2], prose(turn, 30))
        for turn in range(200)
    ] + EDGE_CASE_TURNS[:8]
    formatted_df = chat.format_conversations(
        spark.createDataFrame(rows, TURN_SCHEMA), TOKENIZER_PATH, part_chars=2000
    )
    parts = formatted_df.where("conv_id IS NULL").orderBy("part").collect()
    _, ids, mask = CODEC.encode(
        row[2:] for row in sorted(rows[:200], key=lambda row: row[1:])
    )
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 2400
    assert [token for part in parts for token in part.input_ids] == ids.tolist()
    assert [flag for part in parts for flag in part.loss_mask] == mask.tolist()
    assert collect_digests(
        chat.digest_conversations(formatted_df, TOKENIZER_PATH)
    ) == brute_force.compute_conversation_digests(rows)


def test_empty_input(spark):
    assert (
        queries.conversation_digests(spark.createDataFrame([], TURN_SCHEMA)).collect()
        == []
    )
