"""The prefix trie. All chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from replaylake.llm import jobs
from replaylake.llm.prefix_trie import build_prefix_trie
from replaylake.llm.rows import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def brute_force_prefix_report(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Compute the expected report rows by enumerating every conversation prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children[descendant]
        saved_tokens = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode().split())
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        num_leaves = sum(not children[prefix] for prefix in subtree)
        checksum = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(children[node]),
                num_leaves,
                saved_tokens,
                checksum,
            )
        )
    return rows


def make_turns_df(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df).withColumns(
        {name: F.lit("extra") for name in ("path", "tokens", "step")}
    )


def make_conversations_df(spark, conversations: dict[int, list[tuple[str, str]]]):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def test_matches_hand_computed_trie(spark):
    greeting = ("user", "hello there")
    reply = ("assistant", "how can I help")
    other_reply = ("assistant", "hi")
    turns_df = make_conversations_df(
        spark,
        {
            10: [greeting, reply],
            9: [greeting, reply],
            30: [greeting, other_reply],
            40: [greeting],
        },
    )
    trie = build_prefix_trie(turns_df, conversations=spark.range(8, 11).toDF("conv_id"))
    nodes_df = trie.nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_tokens",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    internal_nodes = [(8, 0, None, 0, 5, 1, 2, 10), (9, 1, 8, 2, 4, 2, 2, 10)]
    assert_rows_equal(
        nodes_df, [*internal_nodes, (9, 2, 9, 4, 2, 0, 1, 4), (30, 2, 9, 1, 1, 0, 1, 0)]
    )
    ends_df = trie.ends.join(trie.nodes, "node").select(
        F.explode("conv_ids"), "conv_id", "depth"
    )
    assert_rows_equal(
        ends_df, [(8, 8, 0), (40, 9, 1), (9, 9, 2), (10, 9, 2), (30, 30, 2)]
    )


@pytest.fixture
def separate_tasks(spark):
    """Disable AQE partition coalescing so that small tables still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_handles_skewed_first_turn_duplicates_and_nested_prefixes(
    spark, separate_tasks, block_rows
):
    rng = random.Random(1)
    turn_pool = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("a", "b c", " d\te  f ")
    ]
    conversations = {
        i: [turn_pool[0], *rng.choices(turn_pool, k=rng.randrange(5))]
        for i in range(-50, 150)
    }
    conversations |= {i: turn_pool[1:4] for i in range(900, 1100)}
    conversations |= {2000 + i: [turn_pool[5]] * i for i in range(1, 40)}
    trie = build_prefix_trie(
        make_conversations_df(spark, conversations), block_rows=block_rows
    )
    assert_rows_equal(
        jobs.build_trie_report(trie), brute_force_prefix_report(conversations)
    )
    assert trie.ends.agg(F.max(F.size("conv_ids"))).first()[0] <= min(block_rows, 100)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    long_conversation = [("user", str(i % 7)) for i in range(300)]
    rows = [
        (1, 5, "user", "late"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "late"),
        (None, 0, "a", "b"),
    ]
    rows += [(3, 0, "user", "twice")] * 2 + [
        (4, 0, "a:", "b"),
        (5, 0, "a", ":b"),
        (6, 0, "user", "É \x00 漢字 🙂"),
    ]
    rows += [(conv_id, 0, "user", long_text) for conv_id in (7, 2**63 - 1)]
    rows += [
        (conv_id, i, *turn)
        for conv_id in (8, 9)
        for i, turn in enumerate(long_conversation)
    ]
    expected = {
        **dict.fromkeys([1, 2], [("", ""), ("user", "late")]),
        3: [("user", "twice")] * 2,
        4: [("a:", "b")],
        5: [("a", ":b")],
        6: [("user", "É \x00 漢字 🙂")],
        **dict.fromkeys([7, 2**63 - 1], [("user", long_text)]),
        **dict.fromkeys([8, 9], long_conversation),
    }
    assert_rows_equal(
        jobs.build_trie_report(build_prefix_trie(make_turns_df(spark, rows))),
        brute_force_prefix_report(expected),
    )


def test_tied_turns_are_ordered_deterministically(spark):
    tied_turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    rows = [
        (conv_id, 0, *turn)
        for conv_id in range(12)
        for turn in random.Random(conv_id).sample(tied_turns, 3)
    ]
    nodes_df = build_prefix_trie(make_turns_df(spark, rows)).nodes
    assert_rows_equal(
        nodes_df.select("depth", "n_convs"), [(depth, 12) for depth in range(4)]
    )


def test_empty_input_returns_no_nodes(spark):
    assert (
        jobs.build_trie_report(build_prefix_trie(make_turns_df(spark, []))).collect()
        == []
    )


def test_job_matches_brute_force(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        read_corpus_table(spark, data_dir, "conversations").collect()
    ):
        conversations[conv_id].append((role, text))
    assert_rows_equal(
        jobs.conversation_prefixes(spark, data_dir),
        brute_force_prefix_report(conversations),
    )
