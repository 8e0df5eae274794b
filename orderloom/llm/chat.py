"""Format the top-ranked branches of reply trees as chat training text with a loss mask. Runs entirely in the JVM.

Each turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles are percent-encoded. Text is escaped by
inserting a backslash after every ``<`` that precedes ``|`` or a backslash, so it cannot contain a special token.
Removing the backslash after each ``<`` restores the original text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    octet_length,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import ScratchTable, freeing_shuffles, materialize
from orderloom.tables import union_all

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-branch reply trees.

    Every row, including duplicates, becomes a message whose parent is the previous row. Rows are ordered by turn,
    role and text, with nulls last. Rows with a null ``conv_id`` form one conversation.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return one formatted row for each of the top ``branches`` root-to-leaf paths per tree.

    Messages have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. Paths are ranked by highest mean score, then greatest length, then smallest leaf id. The result has
    ``tree_id``, ``leaf_id``, a 1-based ``branch_rank``, ``branch_score``, the ``formatted`` text, and ``loss_spans``:
    the 0-based ``start`` and the ``length``, in UTF-8 bytes, of each assistant text in ``formatted``.

    Null roles and texts are treated as empty, null scores are excluded from the mean, and null is a valid id. A message
    whose parent is null or missing is a root. Messages are deduplicated by id, keeping the highest score. Replies that
    lead into a cycle have no root and produce no path. Trees are never collected; only a single path (one row) must
    fit in a task's memory.
    """
    node = expr("struct(tree_id, message_id) AS node")
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    parent = when(
        parent_id.isNotNull(), struct("tree_id", parent_id.alias("message_id"))
    ).alias("parent")
    link_columns = [col("score").cast("double").alias("score"), parent]

    def deduplicate_messages(*columns: Column | str) -> DataFrame:
        deduplicated = messages.groupBy("tree_id", "message_id").agg(
            F.max(struct(*columns)).alias("best")
        )
        return deduplicated.select(node, "best.*")

    with freeing_shuffles(messages.sparkSession):
        nodes = materialize(
            _flag_roots_and_leaves(deduplicate_messages(*link_columns)), "messages"
        )
        best_paths = materialize(
            _select_best_paths(
                lookup_join(_build_ancestor_paths(nodes), nodes, "node", "inner"),
                branches,
            ),
            "paths",
        )
    return _format_branches(
        best_paths.join(deduplicate_messages(*link_columns, "role", "text"), "node")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            _unescape(substr(turn, F.length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_spans(encoded: Column) -> Column:
        span_texts = transform(
            loss_spans,
            lambda span: substr(encoded, span.start + 1, span.length).cast("string"),
        )
        return transform(span_texts, _unescape)

    # The one-element array makes Spark encode the conversation once, not once per span.
    return array_join(transform(array(formatted.cast("binary")), extract_spans)[0], "")


def _flag_roots_and_leaves(links: DataFrame) -> DataFrame:
    links = materialize(links, "links")
    existing_nodes = links.selectExpr("node AS parent", "false AS is_root")
    non_leaf_nodes = (
        links.filter("parent IS NOT NULL")
        .selectExpr("parent AS node", "false AS is_leaf")
        .distinct()
    )
    return lookup_join(
        lookup_join(links, existing_nodes, "parent"), non_leaf_nodes, "node"
    ).fillna(True, ["is_root", "is_leaf"])


def _build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return every ``node`` on the ancestor path of each ``leaf``, with its ``distance`` from the leaf.

    Uses pointer jumping: each iteration self-joins the table on its longest jumps, doubling the distance covered, so
    the iteration count is logarithmic in the depth. Leaves keep all their ancestors; other messages keep only the
    farthest. The jump count decreases on every iteration unless all remaining jumps lead into cycles.
    """
    paths = [
        nodes.filter("is_leaf").selectExpr("node AS leaf", "node", "0L AS distance")
    ]
    ancestors = nodes.filter("NOT is_root").selectExpr(
        "node AS origin", "is_leaf", "parent AS node", "1L AS distance"
    )
    jump_distance, previous_jump_count = 1, None
    while True:
        table = ScratchTable(
            ancestors, "ancestors", jumps=count_if(col("distance") == jump_distance)
        )
        new_ancestors = table.rows.filter(
            f"is_leaf AND distance > {jump_distance // 2}"
        )
        paths.append(new_ancestors.selectExpr("origin AS leaf", "node", "distance"))
        if table.measured["jumps"] in (0, previous_jump_count):
            return union_all(paths)
        jumps = table.rows.filter(col("distance") == jump_distance).selectExpr(
            "origin AS node", "node AS farther"
        )
        stack_expr = f"stack(2, node, distance, farther, distance + {jump_distance}) AS (node, distance)"
        expanded = lookup_join(table.rows, jumps, "node", "inner").selectExpr(
            "origin", "is_leaf", stack_expr
        )
        ancestors = expanded.filter(f"is_leaf OR distance > {jump_distance}")
        jump_distance = 2 * jump_distance
        previous_jump_count = table.measured["jumps"]


def _select_best_paths(path_nodes: DataFrame, branches: int) -> DataFrame:
    aggregates = (
        avg("score").alias("branch_score"),
        count("*").alias("turns"),
        F.max("is_root").alias("is_rooted"),
    )
    rank_window = Window.partitionBy("leaf.tree_id").orderBy(
        desc_nulls_last("branch_score"), desc("turns"), "leaf"
    )
    paths = path_nodes.groupBy("leaf").agg(*aggregates).filter("is_rooted")
    ranked = paths.withColumn("branch_rank", row_number().over(rank_window))
    best_paths = ranked.filter(col("branch_rank") <= branches).select(
        "leaf", "branch_rank", "branch_score"
    )
    return lookup_join(
        path_nodes.select("leaf", "node", "distance"), best_paths, "leaf", "inner"
    )


def _format_branches(path_nodes: DataFrame) -> DataFrame:
    branch_columns = ["leaf", "branch_rank", "branch_score"]
    header = concat(lit(TURN_START), url_encode(coalesce("role", lit(""))), lit("\n"))
    turn = concat(header, _escape(coalesce("text", lit(""))), lit(TURN_END))
    turns = path_nodes.select(
        *branch_columns,
        "distance",
        "role",
        octet_length(header).alias("header_size"),
        turn.alias("turn"),
    )

    cumulative_window = (
        Window.partitionBy("leaf")
        .orderBy(desc("distance"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = (octet_length("turn") - col("header_size") - len(TURN_END)).cast("long")
    start = F.sum(octet_length("turn")).over(cumulative_window) - len(TURN_END) - length
    span = when(
        col("role") == LOSS_ROLE, struct(start.alias("start"), length.alias("length"))
    )
    sorted_turns = sort_array(collect_list(struct("distance", "turn")), asc=False)[
        "turn"
    ]
    return (
        turns.withColumn("span", span)
        .groupBy(*branch_columns)
        .agg(
            array_join(sorted_turns, "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .selectExpr("leaf.tree_id", "leaf.message_id AS leaf_id", "* EXCEPT (leaf)")
    )


def _escape(text: Column) -> Column:
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))
