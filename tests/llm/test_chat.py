"""Test that chat formatting and parsing round-trip for any content. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id, when

from haulbook.llm.chat import audit_chats, format_chats
from haulbook.llm.chat_template import ChatSyntaxError, ChatTemplate, Turn
from haulbook.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.llm.support import stored, make_df, with_clashing_columns
from tests.support import assert_same_rows, records, collect_sorted_rows

SCHEMA = CORPUS_SCHEMAS["conversations"]
TEMPLATE = ChatTemplate()
# A text's suffix can overlap this template's closing marker without being a marker itself.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", {"user": ("U:", "\n\n")}, ("((", "::", "))"), ()
)


def adversarial_text(template: ChatTemplate) -> st.SearchStrategy[str]:
    parts = [
        *sorted(template.markers),
        *"<[&#;:)\nU",
        "&#60;",
        "&#38;",
        "&#10;",
        "60;",
        "é",
    ]
    return st.lists(st.sampled_from(parts), max_size=6).map("".join)


@pytest.mark.parametrize("template", [TEMPLATE, OVERLAPPING_TEMPLATE])
@given(data=st.data())
def test_turns_round_trip_and_markers_in_text_are_escaped(template, data):
    roles = st.sampled_from(sorted(template.roles)) | adversarial_text(template)
    turns = data.draw(
        st.lists(st.builds(Turn, roles, adversarial_text(template)), max_size=4)
    )

    rendered = [template.render(turn) for turn in turns]

    assert template.parse(template.start + "".join(map("".join, rendered))) == turns
    assert not any(
        marker in text for _, text, _ in rendered for marker in template.markers
    )


@pytest.mark.parametrize(
    ("said", "written"),
    [
        ("a < b & [c] &#65;", "a < b & [c] &#65;"),
        ("<b></s>", "<b>&#60;/s>"),
        ("&#60; & <", "&#38;#60; & <"),
    ],
)
def test_only_conflicting_content_is_escaped(said, written):
    assert TEMPLATE.render(Turn("user", said)) == ("[INST]", written, "[/INST]")


@pytest.mark.parametrize(
    "text", ["x", "[INST]a", "[INST]a</s>", "</s>", "[INST]a[/INST]b", "<s><s>"]
)
def test_parser_rejects_malformed_input(text):
    with pytest.raises(ChatSyntaxError):
        TEMPLATE.parse(text)


@pytest.mark.parametrize("start", ["", "&go", "[INST]", "[IN"])
def test_rejects_ambiguous_template(start):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(start)


def test_text_and_loss_mask_with_edge_case_turns_and_clashing_columns(spark):
    turns = [
        (None, None, "assistant", "last"),
        (None, 2, "tool", None),
        (None, 1, "assistant", "😀</s>"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
    ]
    chats = format_chats(with_clashing_columns(make_df(spark, SCHEMA, turns))).orderBy(
        "block"
    )

    assert [
        (row.formatted, row.loss_spans, row.n_escaped) for row in chats.collect()
    ] == [
        (
            "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]"
            "[REPLY]😀&#60;/s></s>[ROLE]tool[SAYS][/ROLE]",
            [(52, 61)],
            1,
        ),
        ("[REPLY]last</s>", [(7, 11)], 0),
    ]


def test_large_conversation_is_split_across_partitions_and_round_trips(cramped_spark):
    role = when(col("id") % 2 == 0, "user").otherwise("assistant")
    columns = [lit(1), "id", role, col("id").cast("string")]
    turns = (
        cramped_spark.range(5_000)
        .select(columns)
        .toDF("conv_id", "turn", "role", "text")
    )

    chunks = format_chats(turns, part_chars=1_000)

    assert chunks.select(spark_partition_id()).distinct().count() == 3
    assert chunks.agg(F.max(length("formatted"))).first()[0] < 1_100
    assert_same_rows(
        audit_chats(chunks), audit_chats(format_chats(turns, turns_per_block=10**6))
    )


def test_output_checksums_match_source(spark, any_corpus):
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    sorted_turns = sorted(
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in map(
            dict.values, stored(any_corpus, "conversations")
        )
    )
    for _, _, role, text, conv_id in sorted_turns:
        transcripts[conv_id] += f"{role}\n{text}\n"
        loss_texts[conv_id] += text * (role == "assistant")

    chats = format_chats(read_corpus_table(spark, any_corpus, "conversations"))
    audit = audit_chats(chats).toArrow()

    for column, expected in (
        ("turns_sha256", transcripts),
        ("loss_sha256", loss_texts),
    ):
        digests = {
            key: sha256(text.encode()).hexdigest() for key, text in expected.items()
        }
        assert dict(collect_sorted_rows(audit, "conv_id", column)) == digests
    assert all(
        row["loss_chars"] == len(loss_texts[row["conv_id"]]) for row in records(audit)
    )
