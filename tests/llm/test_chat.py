"""Tests reply trees against a reference traversal and for exact round trips, using synthetic data."""

import hashlib
import random
from collections import namedtuple
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from offblock.llm import chat, tables
from offblock.llm.chat import (
    ChatTemplate,
    audit_formatted,
    turns_to_reply_trees,
    format_reply_trees,
)
from offblock.sources.tables import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import physical_plan

Message = namedtuple("Message", "conv_id message_id parent_id role text score")

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### ",
    " ###\n",
    "</turn>",
    "\n",
    " ",
    "<|",
    "|>",
    "end",
    "😀",
    "a",
]


def make_messages_df(spark, rows):
    schema = "conv_id long, message_id long, parent_id long, role string, text string, score double"
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def parse_formatted_chats(formatted_df, template=ChatTemplate()):
    text = col("formatted")
    parsed_cols = {
        "turns": template.read_turns(text),
        "loss": template.read_spans(text, "loss_spans"),
    }
    return (
        formatted_df.withColumns(parsed_cols)
        .orderBy("conv_id", "branch", "piece")
        .collect()
    )


def reference_best_paths(tree, max_branches):
    messages_by_id = {message.message_id: message for message in tree}

    def get_path_from_root(message):
        parent = messages_by_id.get(message.parent_id)
        return [*(get_path_from_root(parent) if parent else []), message]

    paths = [
        get_path_from_root(messages_by_id[leaf_id])
        for leaf_id in set(messages_by_id) - {m.parent_id for m in tree}
    ]
    paths.sort(key=lambda p: (-fmean(m.score for m in p), -len(p), p[-1].message_id))
    return paths[:max_branches]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>", "<|end|>")]
)
def test_best_paths_round_trip_with_adversarial_text(spark, template):
    rng = random.Random(10)

    def make_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    def make_tree(conv_id, size, get_parent_id):
        roles = (
            rng.choice(["user", "assistant", make_adversarial_text()])
            for _ in range(size)
        )
        return [
            Message(
                conv_id,
                n,
                get_parent_id(n) if n else None,
                role,
                make_adversarial_text(),
                rng.randint(-2, 2),
            )
            for n, role in enumerate(roles)
        ]

    trees = [
        make_tree(conv_id, rng.randint(1, 25), rng.randrange) for conv_id in range(60)
    ]
    trees += [
        make_tree(60, 900, lambda n: 0),
        make_tree(61, 100, lambda n: max(0, n - rng.randint(1, 2))),
    ]
    messages_df = make_messages_df(
        spark, [message for tree in trees for message in tree]
    )
    rows = parse_formatted_chats(
        format_reply_trees(messages_df, template, branches=3), template
    )
    expected_paths = [path for tree in trees for path in reference_best_paths(tree, 3)]
    for row, path in zip(rows, expected_paths, strict=True):
        assert (row.conv_id, row.leaf_id, row.n_turns) == (*path[-1][:2], len(path))
        assert row.turns == [(message.role, message.text) for message in path]
        assert row.loss == [
            message.text for message in path if message.role == "assistant"
        ]
        assert row.formatted.count(template.closing.strip()) == len(path)


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    messages = [
        (None, 1, 99, None, None, None),
        (None, 2, 1, "assistant", "worse", float("nan")),
        (None, 2, 1, "assistant", "better", 1.0),
        (None, None, 2, "user", "no id", 9.0),
        *((7, n, (n + 1) % 3, "user", "circle", 9.0) for n in range(4)),
        (8, 1, 1, "user", "own parent", 0.0),
    ]
    [row] = parse_formatted_chats(
        format_reply_trees(make_messages_df(spark, messages), branches=5)
    )
    assert (row.conv_id, row.score, row.turns) == (
        None,
        0.5,
        [("", ""), ("assistant", "better")],
    )


def test_formats_linear_turns_in_order_without_python_udfs(spark, monkeypatch):
    plans = []

    def store_spy(df, *args):
        plans.append(physical_plan(df))
        return tables.store(df, *args)

    monkeypatch.setattr(chat, "store", store_spy)
    long_text = "</turn> " * 200_000
    turns = [
        (0, "user", None),
        *[(5, "assistant", "é")] * 2,
        (None, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(1, *turn) for turn in turns[::-1]], TURNS_SCHEMA
        )
    )
    audit_df = audit_formatted(format_reply_trees(turns_to_reply_trees(turns_df)))
    plans.append(physical_plan(audit_df))
    assert plans[-1].count("Exchange") == 1
    audit = audit_df.first()
    serialized_turns = "".join(f"{role}\n{text or ''}\n" for _, role, text in turns)
    assert (audit.n_turns, audit.loss_chars) == (4, 2 + len(long_text))
    assert audit.turns_sha256 == hashlib.sha256(serialized_turns.encode()).hexdigest()
    assert audit.loss_sha256 == hashlib.sha256(f"éé{long_text}".encode()).hexdigest()
    assert not any(
        operator in "".join(plans)
        for operator in ("Python", "Arrow", "RDD", "NestedLoop")
    )


def test_splits_long_conversation_across_rows(spark):
    turns_df = create_local_dataframe(
        spark, [(1, 1000 * n - 9000, "user", str(n)) for n in range(25)], TURNS_SCHEMA
    )
    chunks = parse_formatted_chats(
        format_reply_trees(turns_to_reply_trees(turns_df), max_turns=10)
    )
    assert [row.n_turns for row in chunks] == [10, 10, 5]
    assert [int(turn.text) for row in chunks for turn in row.turns] == list(range(25))


def test_audit_parses_fifty_thousand_turns(spark):
    text = "\ufeff" + "é" * 199
    turn, num_turns = f"### assistant ###\n{text}</turn>\n", 50_000
    spans = [(n * len(turn) + turn.index(text), len(text)) for n in range(num_turns)]
    schema = "formatted string, loss_spans array<struct<start: int, length: int>>"
    formatted_df = create_local_dataframe(spark, [(turn * num_turns, spans)], schema)
    audit = audit_formatted(
        formatted_df.selectExpr("*", "1 conv_id", "1 branch", "3 piece")
    ).first()
    assert (audit.n_turns, audit.piece) == (num_turns, 3)
    assert audit.loss_sha256 == hashlib.sha256((text * num_turns).encode()).hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert audit_formatted(
        format_reply_trees(
            turns_to_reply_trees(create_local_dataframe(spark, [], TURNS_SCHEMA))
        )
    ).isEmpty()


@pytest.mark.parametrize("closing", ["\n", "\\end", "##"])
def test_rejects_ambiguous_delimiters(closing):
    with pytest.raises(ValueError, match="told apart"):
        ChatTemplate(closing=closing)
