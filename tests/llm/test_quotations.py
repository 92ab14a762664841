"""All messages in this module are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

from rostervault.llm.quotations import build_conversations, link_quotations
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, uses_python_udf
from tests.support import to_multiset, make_df

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_rebuilds_thread_in_reply_order_and_strips_quotes(spark):
    thread = [
        ("ann", "How do I sort a list? It has numbers in it."),
        (
            "bob",
            "On Monday, Ann wrote:\r\n\r\n> HOW do I\r\n> sort a list?\r\n\r\nUse sorted.\r\n",
        ),
        (
            "cy",
            "> It has numbers in it.\nWhich kind?\n> How do I sort a list?\n    In place?",
        ),
        (
            "ann",
            "Thanks!\n\nBob wrote:\n> > How do I sort a list? It has numbers in it.\n> Use sorted",
        ),
        ("dee", ">> Use sorted.\n> A reply that was lost.\nAgreed, 2 > 1."),
        (None, "> Nobody said this.\nA new topic, as I wrote:"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(thread)]
    messages_df = make_df(
        spark, [*rows, (2, 9, "eve", "> Use sorted.\nElsewhere.")], MESSAGES_SCHEMA
    )
    result_df = build_conversations(messages_df)
    assert not uses_python_udf(result_df)
    main_thread, new_topic, other_conversation = result_df.orderBy(
        "conv_id", "root_turn"
    ).collect()
    assert [(turn.turn, turn.reply_to, turn.text) for turn in main_thread.turns] == [
        (0, None, thread[0][1]),
        (1, 0, "Use sorted."),
        (3, 1, "Thanks!"),
        (4, 1, "Agreed, 2 > 1."),
        (2, 0, "Which kind?\n\n    In place?"),
    ]
    assert new_topic.chat == "<|im_start|>unknown\nA new topic, as I wrote:<|im_end|>\n"
    assert (other_conversation.root_turn, other_conversation.n_turns) == (9, 1)


@pytest.mark.usefixtures("as_if_huge")
def test_large_branching_thread_matches_depth_first_traversal(spark, monkeypatch):
    monkeypatch.setattr("rostervault.llm.quotations._SIBLINGS_PER_SLICE", 8)
    rng = random.Random(0)
    parents = {
        turn: rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 250)
    }
    rows = [(1, 0, "user", generate_prose(0, 8))]
    rows += [
        (1, turn, "user", f"> {generate_prose(parent, 8)}\n{generate_prose(turn, 8)}")
        for turn, parent in parents.items()
    ]

    def walk(turn):
        yield turn, parents.get(turn), generate_prose(turn, 8)
        for reply in (reply for reply, parent in parents.items() if parent == turn):
            yield from walk(reply)

    chunks = sorted(
        build_conversations(
            make_df(spark, rows, MESSAGES_SCHEMA), max_turns=100
        ).collect()
    )
    assert [chunk.n_turns for chunk in chunks] == [100, 100, 50]
    assert [
        (t.turn, t.reply_to, t.text) for chunk in chunks for t in chunk.turns
    ] == list(walk(0))


def test_linking_preserves_all_edge_case_rows(spark):
    long_text = "\n".join(generate_prose(line, 5) for line in range(10_000))
    rows = [(7, turn, None, text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, 1, "a", long_text),
        (None, None, "b", "> " + long_text.replace("\n", "\n> ") + "\nyes"),
    ]
    rows += [
        (3, 1, "a", "same"),
        (3, 1, "a", "same"),
        (3, 1, "b", "> same\ntie"),
        (3, 2, "c", ">" * 9_000),
    ]
    colliding_cols = {
        name: lit("x") for name in ("node", "parent", "thread", "quoted", "position")
    }
    linked_df = link_quotations(
        make_df(spark, rows, MESSAGES_SCHEMA).withColumns(colliding_cols)
    )
    assert to_multiset(linked_df, "conv_id", "turn", "role") == to_multiset(
        row[:3] for row in rows
    )
    replies = to_multiset(
        linked_df.filter("position > 0"), "conv_id", "text", "reply_to", "quote_level"
    )
    assert replies == to_multiset([(None, "yes", 1, 1), (3, "tie", 1, 1)])
    assert linked_df.filter("text is null").isEmpty()


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations(make_df(spark, [], MESSAGES_SCHEMA)).collect() == []
