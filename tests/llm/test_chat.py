"""All conversations in these tests are synthetic."""

import random
from statistics import mean

from pyspark.sql.functions import col

from orderloom.llm.chat import (
    format_reply_trees,
    extract_loss_text,
    link_turns,
    parse_turns,
)
from orderloom.tables import create_local_dataframe
from tests.llm.support import uses_python_worker, with_conflicting_columns
from tests.support import assert_same_rows

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(chats_df):
    formatted = col("formatted")
    return chats_df.withColumns(
        {
            "turns": parse_turns(formatted),
            "learned": extract_loss_text(formatted, col("loss_spans")),
        }
    )


def test_formats_best_branch_with_loss_mask(spark):
    messages = [(1, 1, None, "user", "Où?", 0.0)]
    messages += [
        (1, 2, 1, "assistant", "No.", 1.0),
        (1, 3, 1, "assistant", "<|là", 5.0),
    ]
    chats_df = format_reply_trees(
        with_conflicting_columns(
            create_local_dataframe(spark, messages, MESSAGES_SCHEMA)
        )
    )
    [chat] = chats_df.collect()
    assert (
        chat.formatted
        == "<|im_start|>user\nOù?<|im_end|>\n<|im_start|>assistant\n<\\|là<|im_end|>\n"
    )
    assert (chat.leaf_id, chat.branch_rank, chat.branch_score, chat.loss_spans) == (
        3,
        1,
        2.5,
        [(54, 6)],
    )
    assert not uses_python_worker(chats_df)


def test_branch_ranking_matches_brute_force_across_tree_shapes(spark):
    rng, messages, expected = random.Random(0), [], []
    parent_selectors = [
        rng.randrange,
        lambda node_id: node_id - 1,
        lambda node_id: 0,
        lambda node_id: max(0, node_id - rng.randint(1, 3)),
    ]
    for tree_id, choose_parent in enumerate(parent_selectors):
        parents = [None, *map(choose_parent, range(1, 34))]
        scores = [float(rng.randint(0, 2)) for _ in parents]
        messages += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in enumerate(parents)
        ]
        paths = [[0]]
        for node, parent in enumerate(parents[1:], 1):
            paths.append([*paths[parent], node])
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda path: (
                -mean(scores[node] for node in path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, rank, list(map(str, path)))
            for rank, path in enumerate(leaf_paths[:3], 1)
        ]
    chats_df = parse_formatted_chats(
        format_reply_trees(
            create_local_dataframe(spark, messages, MESSAGES_SCHEMA), branches=3
        )
    )
    assert_same_rows(chats_df.select("tree_id", "branch_rank", "turns.text"), expected)


def test_handles_orphans_cycles_duplicates_and_null_ids(spark):
    rows = [
        (1, 1, 99, "orphan", None),
        *[
            (2, 1, 2, "ring", 9.0),
            (2, 2, 1, "ring", 9.0),
            (2, 3, 2, "off the ring", 9.0),
            (2, 4, None, "root", 0.0),
        ],
        (3, 1, 1, "its own parent", 0.0),
        *[
            (4, 1, None, "worse", 0.0),
            (4, 1, None, "better", 1.0),
            (4, 1, None, "better", 1.0),
        ],
        *[(None, 1, None, "no tree", 0.0), (None, None, 1, "no id", 0.0)],
    ]
    messages_df = create_local_dataframe(
        spark, [(*row[:3], "user", *row[3:]) for row in rows], MESSAGES_SCHEMA
    )
    actual_df = parse_formatted_chats(
        format_reply_trees(messages_df, branches=5)
    ).select("tree_id", "turns.text")
    assert_same_rows(
        actual_df,
        [(1, ["orphan"]), (2, ["root"]), (4, ["better"]), (None, ["no tree", "no id"])],
    )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "im_end|>",
        "%41+",
        "é😀",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            chat,
            rng.choice([None, 0, 1, 2]),
            rng.choice(["user", "assistant", None, make_adversarial_text()]),
            text,
        )
        for chat in [None, *range(150)]
        for text in (
            make_adversarial_text(),
            make_adversarial_text(),
            make_adversarial_text(),
            None,
        )
    ]
    rows += [*rows[:8], (7, 9, "assistant", "<|" * 100_000)]
    expected = {chat: [] for chat, *_ in rows}
    for chat, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        expected[chat].append((role or "", text or ""))

    chats = parse_formatted_chats(
        format_reply_trees(
            link_turns(
                with_conflicting_columns(
                    create_local_dataframe(spark, rows, TURNS_SCHEMA)
                )
            )
        )
    ).collect()
    assert {chat.tree_id: list(map(tuple, chat.turns)) for chat in chats} == expected
    for chat in chats:
        assert chat.learned == "".join(
            text for role, text in expected[chat.tree_id] if role == "assistant"
        )
        assert chat.formatted.count("<|") == 2 * len(chat.turns)


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_reply_trees(
            link_turns(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
