"""Format the best root-to-leaf paths of reply trees as training conversations, using only DataFrame operations.

Paths are found by pointer doubling. Each self-join doubles the distance to a message's known ancestor, so a path of a
million turns takes twenty joins. Only ids and scores go through those joins. Texts are shuffled once, by tree, for both
the path join and formatting. Trees too large for one task are first repartitioned by message, so that only their
selected paths are ever aggregated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from almoner.llm import chat_template
from almoner.llm.steps import IntermediateStore, job_steps, materialize
from almoner.operators.lookup import hot_keys

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "branch", "leaf_id", "score"]

# Lets two tables that are partitioned by tree be joined on tree and message without another shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


def build_reply_chains(turns_df: DataFrame) -> DataFrame:
    """Convert a flat log (``conv_id, turn, role, text``) into messages that each reply to the previous row.

    All rows are kept: ties on turn are broken by role and text, with nulls last. Every message gets a score of 0.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *(asc_nulls_last(name) for name in ("turn", "role", "text"))
    )
    numbered_df = turns_df.select(
        "conv_id", "role", "text", row_number().over(turn_window).alias("message_id")
    )
    return numbered_df.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(
    messages_df: DataFrame, *, branches: int | None = 1, learn_to_stop: bool = False
) -> DataFrame:
    """Format one conversation for each of the top ``branches`` paths of every tree, or for all paths if ``None``.

    ``messages_df`` has ``tree_id, message_id, parent_id, role, text, score``. Paths are ranked by mean score; ties go
    to the longer path and then to the smaller leaf id. The result has ``tree_id, branch`` (the one-based rank),
    ``leaf_id, score, n_turns, formatted`` and ``loss_spans``: the zero-based ``(start, length)`` of each assistant text,
    in code points. With ``learn_to_stop`` a span also covers the end marker. A conversation is a single string, so it
    must stay under 2 GB.

    A null text or role is treated as empty, and a null or NaN score as 0. A message whose parent is null or missing is
    a root. Messages with a null tree or message id, and those in or below a cycle, are dropped. Duplicate messages are
    resolved by keeping the first by parent, score, role and text. Other columns are ignored, and empty input yields
    empty output. ``messages_df`` is evaluated more than once, so it must be deterministic.
    """
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0)).alias(
        "score"
    )
    text_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    cleaned_df = messages_df.dropna(subset=_MESSAGE_KEYS).select(
        *_MESSAGE_KEYS, "parent_id", score, *text_cols
    )

    def build_conversations(positions_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        turns_df = (
            _deduplicate_messages(texts_df)
            .select(*_MESSAGE_KEYS, "role", "text")
            .join(positions_df.hint("merge"), _MESSAGE_KEYS)
        )
        return _format_conversations(turns_df, learn_to_stop)

    with job_steps(messages_df.sparkSession, "reply-trees") as store:
        nodes_df = store.save(_deduplicate_messages(cleaned_df.drop("role", "text")))
        *ancestor_tables, paths = _build_ancestor_tables(nodes_df, store)
        join_inputs = (
            store.save(
                _expand_leaf_paths(
                    _select_top_leaves(nodes_df, paths, branches), ancestor_tables
                )
            ),
            cleaned_df,
        )
        tree_hash = xxhash64("tree_id")
        is_hot_tree = tree_hash.isin(
            list(hot_keys(nodes_df.select(tree_hash.alias("tree")), "tree"))
        )
        regular_df = build_conversations(
            *(df.where(~is_hot_tree).repartition("tree_id") for df in join_inputs)
        )
        skewed_df = build_conversations(
            *(df.where(is_hot_tree).repartition(*_MESSAGE_KEYS) for df in join_inputs)
        )
        return materialize(
            regular_df.union(skewed_df), settings=_COPARTITIONED_JOIN_SETTINGS
        )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Keep one row per message: the minimum by its non-key columns, compared in column order."""
    value_struct = struct(
        *(name for name in messages_df.columns if name not in _MESSAGE_KEYS)
    )
    return (
        messages_df.groupBy(*_MESSAGE_KEYS)
        .agg(F.min(value_struct).alias("row"))
        .select(*_MESSAGE_KEYS, "row.*")
    )


def _build_ancestor_tables(
    messages_df: DataFrame, store: IntermediateStore
) -> list[DataFrame]:
    """Build the pointer-doubling tables, where table k maps each message to its ancestor ``up``, 2 ** k levels above.

    ``depth`` and ``total`` are the message count and score sum below that ancestor. ``up`` is null past the root, so in
    the last table they cover the whole path. If an iteration resolves no messages, the rest are in or below a cycle.
    """
    has_ancestor = isnotnull("up")
    initial_df = messages_df.selectExpr(
        *_MESSAGE_KEYS, "parent_id AS up", "1L AS depth", "score AS total"
    )
    current_df, num_unresolved = store.save_and_count(initial_df, has_ancestor)
    tables, prev_unresolved = [current_df], None
    while num_unresolved not in (0, prev_unresolved):
        ancestors_df = current_df.toDF(
            "tree_id", "up", "next_up", "next_depth", "next_total"
        )
        joined_df = current_df.where(has_ancestor).join(
            ancestors_df, ["tree_id", "up"], "left"
        )
        sum_exprs = "depth + coalesce(next_depth, 0)", "total + coalesce(next_total, 0)"
        prev_unresolved = num_unresolved
        next_df = current_df.where(~has_ancestor).union(
            joined_df.selectExpr(*_MESSAGE_KEYS, "next_up", *sum_exprs)
        )
        current_df, num_unresolved = store.save_and_count(next_df, has_ancestor)
        tables.append(current_df)
    return tables


def _select_top_leaves(
    messages_df: DataFrame, paths: DataFrame, branches: int | None
) -> DataFrame:
    parents_df = messages_df.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves_df = paths.where(isnull("up")).join(parents_df, _MESSAGE_KEYS, "left_anti")
    scored_df = leaves_df.select(
        "tree_id",
        col("message_id").alias("leaf_id"),
        expr("total / depth AS score"),
        "depth",
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("depth"), "leaf_id"
    )
    ranked_df = scored_df.withColumn("branch", row_number().over(rank_window))
    # Spark also applies this limit before the shuffle, so each task shuffles only a few leaves per tree.
    return ranked_df if branches is None else ranked_df.where(col("branch") <= branches)


def _expand_leaf_paths(
    leaves_df: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """List each path's messages with a one-based ``position``. Longest jumps go first to keep intermediates small."""
    expanded_df = leaves_df.select(
        *_BRANCH_COLUMNS,
        col("leaf_id").alias("message_id"),
        col("depth").alias("position")
    )
    for level, ancestors_df in reversed(list(enumerate(ancestor_tables))):
        joined_df = expanded_df.join(
            ancestors_df.where(isnotnull("up")).select(*_MESSAGE_KEYS, "up"),
            _MESSAGE_KEYS,
            "left",
        )
        ancestor = struct(
            col("up").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        message_and_ancestor = inline(array(struct("message_id", "position"), ancestor))
        expanded_df = joined_df.select(*_BRANCH_COLUMNS, message_and_ancestor).where(
            col("position") > 0
        )
    return expanded_df


def _format_conversations(turns_df: DataFrame, learn_to_stop: bool) -> DataFrame:
    role = col("role")
    parts = {
        "opening": chat_template.get_opening_marker(role),
        "body": chat_template.escape(col("text")),
        "closing": chat_template.get_closing_marker(role),
    }
    running_window = (
        Window.partitionBy("tree_id", "branch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = len(chat_template.BEGIN) + F.sum(length(concat(*parts))).over(
        running_window
    )
    offsets_df = turns_df.withColumns(parts).withColumn(
        "start", (end_offset - length("closing") - length("body")).cast("int")
    )
    span_length = length("body") + (length("closing") if learn_to_stop else 0)
    loss_span = when(
        role == chat_template.ASSISTANT, struct("start", span_length.alias("length"))
    )
    ordered_texts = sort_array(
        collect_list(struct("position", concat(*parts).alias("text")))
    )["text"]
    return offsets_df.groupBy(*_BRANCH_COLUMNS).agg(
        count("*").alias("n_turns"),
        concat(lit(chat_template.BEGIN), array_join(ordered_texts, "")).alias(
            "formatted"
        ),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
