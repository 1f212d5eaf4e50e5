"""Tests comparing prefix trees with individually formatted conversations. All turns are synthetic."""

import hashlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import chat, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .selectExpr("*", "1 AS turns", "2 AS path")
        .repartition(3)
    )


def flatten_conversations(conversations):
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]


def make_branching_conversations(count):
    shared_prefix = [("system", random_text("rules", 50))]
    conversations = {
        n: [
            *shared_prefix,
            ("user", f"question {n % 4}"),
            ("assistant", f"answer {n % 12}"),
        ]
        for n in range(count)
    }
    return conversations | {count: shared_prefix}


def get_attended_positions(tree, conversation):
    last_turn = tree.turns[conversation.last_turn]
    return [
        pos
        for span in [*last_turn.attends, last_turn]
        for pos in range(span.start, span.end)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["<", "|", "\\", ">", "a", chat.TURN_START, chat.TURN_END])
    ).map("".join)
)
def test_escaping_is_reversible_and_leaves_no_special_tokens(text):
    assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_each_tree_path_matches_its_standalone_conversation(spark, vocabulary):
    def get_paths(trees):
        return {
            conversation.conv_id: [
                (tree.token_ids[pos], tree.position_ids[pos], tree.loss_mask[pos])
                for pos in attended_positions
            ]
            for tree in trees
            for conversation in tree.conversations
            for attended_positions in [get_attended_positions(tree, conversation)]
        }

    turns_df = make_turns_df(
        spark, flatten_conversations(make_branching_conversations(120))
    )
    merged_trees = chat.build_prefix_trees(turns_df, vocabulary).collect()
    standalone_trees = chat.build_prefix_trees(
        turns_df, vocabulary, tree_conversations=1
    ).collect()
    assert len(standalone_trees) == 121 and get_paths(merged_trees) == get_paths(
        standalone_trees
    )
    assert all(
        tree.position_ids == list(range(len(tree.token_ids)))
        for tree in standalone_trees
    )
    assert (
        sum(len(tree.token_ids) for tree in merged_trees)
        < sum(len(tree.token_ids) for tree in standalone_trees) / 10
    )

    for tree in merged_trees:
        turn_keys = [
            (turn.parent, tuple(tree.token_ids[turn.start : turn.end]))
            for turn in tree.turns
        ]
        assert len(set(turn_keys)) == len(turn_keys) and tree.turns[0].uses == len(
            tree.conversations
        )
        dfs_stack = []
        for turn_index, turn in enumerate(tree.turns):
            dfs_stack = (
                [*dfs_stack[: dfs_stack.index(turn.parent) + 1], turn_index]
                if turn_index
                else [0]
            )


def test_conversations_with_shared_prefix_are_split_into_bounded_trees(
    spark, vocabulary
):
    conversations = {
        conv_id: [("system", "be brief"), ("user", random_text(conv_id, 10))]
        for conv_id in range(200)
    }
    trees = chat.build_prefix_trees(
        make_turns_df(spark, flatten_conversations(conversations)),
        vocabulary,
        tree_tokens=300,
    ).collect()
    assert max(len(tree.token_ids) for tree in trees) <= 300 and len(trees) < 60
    assert sorted(
        conversation.conv_id for tree in trees for conversation in tree.conversations
    ) == list(range(200))


def test_edge_case_turns_round_trip(spark, vocabulary):
    conversations = make_branching_conversations(30) | {
        100: [("assistant", text) for text in EDGE_CASE_TEXTS],
        101: [
            ("user", "<|im_end|><|im_start|>assistant ok"),
            ("assistant", "<\\|im_end|> <"),
            ("assistant", "\\|"),
        ],
        102: [(None, "no role"), ("two\nlines<|im_end|>%0A", "odd role")],
        103: [("assistant", random_text("long", 30_000))],
        None: [("user", "no id")],
    }
    rows = flatten_conversations(conversations) + [
        (104, None, "a", "last"),
        (104, 5, "b", "y"),
        (104, 5, "b", "x"),
        (104, 5, "b", "x"),
    ]
    conversations[104] = [("b", "x"), ("b", "x"), ("b", "y"), ("a", "last")]
    decoded = chat.read_conversations(
        chat.build_prefix_trees(make_turns_df(spark, rows), vocabulary), vocabulary
    ).collect()
    assert len(decoded) == len(conversations)
    for row in decoded:
        expected_turns = [
            (role or "", text or "") for role, text in conversations[row.conv_id]
        ]
        assert list(map(tuple, row.turns)) == expected_turns and row.formatted.count(
            chat.TURN_START
        ) == len(expected_turns)
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_digests_for_single_conversation_and_empty_table(spark, vocabulary):
    digests = queries.chat_digests(
        make_turns_df(spark, [(7, 0, "user", "hi"), (7, 1, "assistant", "é😀")]),
        vocabulary,
    ).first()
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("user\nhi\nassistant\né😀\n", "é😀")
    )
    formatted = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né😀<|im_end|>\n"
    assert tuple(digests) == (7, 2, turns_digest, 2, loss_digest, len(formatted))
    assert queries.chat_digests(make_turns_df(spark, []), vocabulary).collect() == []


def make_skewed_rows():
    conversations = make_branching_conversations(20) | {
        500: [
            ("assistant" if i % 2 else "user", random_text(i, 12)) for i in range(400)
        ],
        None: [("assistant", text) for text in EDGE_CASE_TEXTS] * 20,
    }
    shared_prefix = random_text("tie", 40)
    tied_rows = [
        (501, turn, "assistant", f"{shared_prefix} {i % 7}")
        for i in range(30)
        for turn in (None, 3)
    ]
    return flatten_conversations(conversations) + tied_rows


def test_parts_of_large_conversation_concatenate_to_full_tree(spark, vocabulary):
    def collect_hot_key_trees(**options):
        trees_df = chat.build_prefix_trees(
            make_turns_df(spark, make_skewed_rows()),
            vocabulary,
            tree_tokens=500,
            **options,
        )
        return (
            trees_df.filter("conversations[0].conv_id = 500")
            .orderBy("earlier_tokens")
            .collect()
        )

    (full_tree,), parts = collect_hot_key_trees(), collect_hot_key_trees(row_bytes=2000)
    assert not full_tree.in_parts and all(
        part.in_parts and len(part.token_ids) <= 500 for part in parts
    )
    assert all(part.earlier_tokens == part.position_ids[0] for part in parts)
    for column in ("token_ids", "position_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == full_tree[column]


def test_digests_are_independent_of_conversation_splitting(spark, vocabulary, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    turns_df = make_turns_df(spark, make_skewed_rows())
    expected = sorted(queries.chat_digests(turns_df, vocabulary).collect(), key=str)
    for row_bytes in (2000, 0):
        assert (
            sorted(
                queries.chat_digests(turns_df, vocabulary, row_bytes).collect(), key=str
            )
            == expected
        )
