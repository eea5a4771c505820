"""Tests for reply tree formatting. The chat turns defined here are synthetic."""

import math
import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import col, lit

from almoner.llm import chat_template, queries, reply_trees
from almoner.llm.reply_trees import format_reply_trees
from almoner.operators.lookup import hot_keys
from tests.llm.rows import EDGE_CASE_TEXTS, table

MESSAGE_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_branch_texts(formatted):
    turns = chat_template.parse_turns(col("formatted"))["text"]
    return {
        (tree_id, branch): texts
        for tree_id, branch, texts in formatted.select(
            "tree_id", "branch", turns
        ).collect()
    }


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_top_branches_match_brute_force(spark, like_a_cluster, without_python_tasks):
    rng, rows, expected = random.Random(0), [], {}
    for tree_id, size in enumerate([1, 2, 9, 30, 200]):
        ids, paths = rng.sample(range(1000), size), {None: []}
        for position, message_id in enumerate(ids):
            parent_id = rng.choice(ids[max(0, position - 25) : position] or [None])
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    rng.choice(["user", "assistant"]),
                    f"m{message_id}",
                    rng.randrange(3),
                )
            )
            paths[message_id] = [*paths[parent_id], rows[-1]]
        leaves = set(ids) - {paths[message_id][-1][2] for message_id in ids}
        ranked = sorted(
            (-sum(row[5] for row in paths[n]) / len(paths[n]), -len(paths[n]), n)
            for n in leaves
        )
        expected |= {
            (tree_id, rank): [row[4] for row in paths[leaf]]
            for rank, (_, _, leaf) in enumerate(ranked[:3], 1)
        }
    assert (
        collect_branch_texts(
            format_reply_trees(table(spark, rows, MESSAGE_SCHEMA), branches=3)
        )
        == expected
    )


def test_hot_key_tree_is_partitioned_by_message_and_preserves_all_paths(
    spark, like_a_cluster, monkeypatch
):
    hot_key_results = []
    monkeypatch.setattr(
        reply_trees,
        "hot_keys",
        lambda *args: hot_key_results.append(hot_keys(*args)) or hot_key_results[0],
    )
    rows = [(0, n, 0 if n else None, "user", f"m{n}", 0.0) for n in range(4000)]
    rows += [
        (tree_id, 0, None, "user", f"t{tree_id}", 0.0) for tree_id in range(1, 2000)
    ]
    expected = {(0, n): ["m0", f"m{n}"] for n in range(1, 4000)} | {
        (n, 1): [f"t{n}"] for n in range(1, 2000)
    }
    assert (
        collect_branch_texts(
            format_reply_trees(
                table(spark, rows + rows[:9], MESSAGE_SCHEMA), branches=None
            )
        )
        == expected
    )
    assert len(hot_key_results[0]) == 1


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, "assistant", "b", math.nan),
        (1, 6, 5, "assistant", "a", 0.0),
        (1, 7, 5, None, None, -1.0),
        (2, 1, 2, "user", "cycle", 9.0),
        (2, 2, 1, "user", "cycle", 9.0),
        (2, 3, 2, "user", "below a cycle", 9.0),
        (2, 4, 4, "user", "own parent", 9.0),
        (2, 5, None, "user", "root", 0.0),
        (None, 1, None, "user", "no tree", 0.0),
        (3, None, None, "user", "no id", 0.0),
    ]
    messages = table(spark, rows, MESSAGE_SCHEMA).withColumns(
        dict.fromkeys(["up", "depth", "row", "branch"], lit("x"))
    )
    expected = {(1, 1): ["orphan", "a"], (1, 2): ["orphan", ""], (2, 1): ["root"]}
    assert collect_branch_texts(format_reply_trees(messages, branches=None)) == expected


def test_chat_template_and_loss_mask(spark):
    turns = [
        ("system", "a<b [c]"),
        ("user", "[/INST]😀"),
        ("assistant", "</s> [\\INST]"),
        ("tool", "42"),
    ]
    rows = [(1, n, n - 1, role, text, 0.0) for n, (role, text) in enumerate(turns)]
    actual = format_reply_trees(
        table(spark, rows, MESSAGE_SCHEMA), learn_to_stop=True
    ).first()
    assert (
        actual.formatted
        == r"<s>[SYS]a<b [c][/SYS][INST][\/INST]😀[/INST]<\/s> [\\INST]</s>[ROLE]tool[/ROLE]42[/TURN]"
    )
    assert [
        actual.formatted[start:][:length] for start, length in actual.loss_spans
    ] == [r"<\/s> [\\INST]</s>"]


def test_adversarial_conversations_round_trip(spark, without_python_tasks):
    rng = random.Random(1)
    fragments = [
        *"<s> </s> [INST] [/INST] [SYS] [/SYS] [ROLE] [/ROLE] [/TURN] INST] s>".split(),
        *"<[\\/$\n😀",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "", "[/ROLE]user"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)),
    ]
    rows = [
        (rng.randrange(60), rng.choice([None, *range(9)]), rng.choice(roles), text)
        for text in texts
    ]
    rows += [
        *rows[:20],
        *(
            (60, n, "assistant", "😀</s>" * size)
            for n, size in enumerate([200_000, 0, 170, 171, 1])
        ),
    ]
    actual = (
        queries.chat_round_trip(table(spark, rows, TURN_SCHEMA))
        .drop("formatted_chars")
        .collect()
    )
    assert sorted(actual) == sorted(compute_expected_digests(rows))


def test_empty_input(spark):
    assert queries.chat_round_trip(table(spark, [], TURN_SCHEMA)).count() == 0


def test_sample_conversations_round_trip(spark, medium_dir):
    turns = queries.read_table(spark, medium_dir, "conversations")
    assert sorted(
        queries.chat_round_trip(turns).drop("formatted_chars").collect()
    ) == sorted(compute_expected_digests(turns.collect()))
