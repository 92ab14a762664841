"""Build chat transcripts from messages that quote each other, as in email and forum threads.

Messages have ``conv_id``, ``turn``, ``role`` and ``text`` columns. Quotations are matched within a
``conv_id``, which can be a single thread or a whole mailing list, and ``turn`` is any value that
sorts its messages chronologically. Lines that start with ">" are quoted, one level per marker.

All logic uses native Spark expressions, and no step collects a whole conversation, or all replies
to one message, in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    format_string,
    get,
    inline,
    lag,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from rostervault.llm.rows import text_or_empty, with_struct_fields
from rostervault.llm.spans import bind
from rostervault.operators.frames import union_by_name
from rostervault.operators.graphs import find_roots
from rostervault.session import parallelism
from rostervault.sources.scratch import MaterializedFrame, held, store

MAX_TURNS = 256

_QUOTE_PREFIX = r"\A(?:[ \t]*+>)++ ?"
# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = (
    r"(?:\b(?:wrote|writes|said)|\bschrieb\b[^:]{0,120}+|a écrit|escribió) ?:\s*+\z"
)
_SENTENCE_END = r"[.!?](?=\s)|[。！？]|\n(?=\n)"
# A form feed marks sentence boundaries after punctuation is stripped.
_SENTENCE_DELIMITER = "\f"
_IGNORED_CHARS = rf"[^\p{{L}}\p{{N}}\n{_SENTENCE_DELIMITER}]"
_SIBLINGS_PER_SLICE = 4_096


def link_quotations(messages: DataFrame) -> DataFrame:
    """Strip quotations from each message and assign its parent, thread and position.

    A message's parent is the earlier message that originated the most quoted characters; ties go
    to the later one. Deeper quote levels are used only if no shallower level has a match. Matching
    ignores case, punctuation and line wrapping. A message with no matched quotation starts a new
    thread. Threads are ordered depth-first: each message is followed by its replies, oldest first,
    each with its own replies.

    Returns the four message columns, ``reply_to`` and ``root_turn`` (turn values), ``quote_level``,
    a zero-based ``position``, and a ``thread`` id that is valid only within this result. Other
    columns are ignored. Null text is treated as empty, null ``conv_id`` values form one
    conversation, null turns sort last, equal turns are ordered by role and text, and duplicate
    rows remain separate messages.
    """
    nodes_df = _assign_node_ids(messages).rows
    links = store(_find_parent_links(nodes_df), "reply-links")
    order_df = _compute_reply_order(nodes_df.select("node"), links)

    def select_turns(node_col: str, turn_col: str) -> DataFrame:
        return nodes_df.select("node", "turn").toDF(node_col, turn_col)

    replies = store(
        links.rows.join(select_turns("parent", "reply_to"), "parent"), "replies"
    )
    positions = store(
        order_df.join(select_turns("thread", "root_turn"), "thread"), "thread-places"
    )
    return (
        nodes_df.join(positions.lookup(), "node")
        .join(replies.lookup(), "node", "left")
        .select(
            *("conv_id", "turn", "role", "text"),
            *("reply_to", "quote_level", "thread", "root_turn", "position"),
        )
    )


def build_conversations(messages: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Aggregate each `link_quotations` thread into a ``turns`` array and ChatML text in ``chat``.

    Threads longer than ``max_turns`` messages are split into multiple rows, numbered by ``part``.
    A null role is rendered as "unknown". Empty input returns an empty result.
    """

    def format_turn(turn: Column) -> Column:
        role = coalesce(turn["role"], lit("unknown"))
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", role, turn["text"])

    part = (col("position") / max_turns).cast("int").alias("part")
    turn = struct("position", "turn", "reply_to", "role", "text")
    return (
        link_quotations(messages)
        .groupBy("conv_id", "root_turn", "thread", part)
        .agg(count("*").alias("n_turns"), sort_array(collect_list(turn)).alias("turns"))
        .withColumn("chat", array_join(transform("turns", format_turn), ""))
        .drop("thread")
    )


def _assign_node_ids(messages: DataFrame) -> MaterializedFrame:
    """Parse messages and assign ``node`` ids that increase with time within each conversation."""
    parsed_df = with_struct_fields(
        messages.select("conv_id", "turn", "role", "text"),
        _parse_message(text_or_empty()),
    )
    sort_keys = "conv_id", asc_nulls_last("turn"), "role", "text", xxhash64("quoted")
    with held(parsed_df, "parsed-messages") as stored:
        partitioned_df = stored.rows.repartitionByRange(
            parallelism(messages.sparkSession), *sort_keys
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
        return store(
            sorted_df.withColumn("node", monotonically_increasing_id()), "messages"
        )


def _parse_message(text: Column) -> Column:
    """Extract the unquoted ``text``, its ``written`` passages and ``quoted`` passages by level."""

    def parse_line(line: Column) -> Column:
        def split_quote_prefix(prefix: Column) -> Column:
            level = length(prefix) - length(replace(prefix, lit(">")))
            body = rtrim(substr(line, length(prefix) + 1))
            return struct(level.alias("level"), body.alias("body"))

        return bind(regexp_extract(line, _QUOTE_PREFIX, 0), split_quote_prefix)

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = get(
                lines, i + when(get(lines, i + 1)["body"] == "", 2).otherwise(1)
            )
            is_deeper = coalesce(next_line["level"], lit(0)) > line["level"]
            return is_deeper & line["body"].rlike(_ATTRIBUTION)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    def split_by_level(lines: Column) -> Column:
        def get_text(level: Column | int) -> Column:
            bodies = transform(
                lines, lambda line: when(line["level"] == level, line["body"])
            )
            return array_join(bodies, "\n", null_replacement="")

        def hash_quotes(level: Column) -> Column:
            return transform(
                _hash_passages(get_text(level)), lambda p: p.withField("level", level)
            )

        def build_struct(own_text: Column) -> Column:
            levels = array_remove(array_distinct(lines["level"]), 0)
            quoted = flatten(transform(levels, hash_quotes)).alias("quoted")
            return struct(
                own_text.alias("text"),
                _hash_passages(own_text).alias("written"),
                quoted,
            )

        unquoted = regexp_replace(btrim(get_text(0), lit("\n")), "\n\n\n+", "\n\n")
        return bind(unquoted, build_struct)

    lines = transform(split(text, "\r?\n"), parse_line)
    return bind(bind(lines, drop_attributions), split_by_level)


def _hash_passages(text: Column) -> Column:
    """Return ``hash`` and ``chars`` for a text, its sentences and its lines (alphanumerics only).

    Sentence hashes tolerate rewrapped lines, line hashes tolerate mid-sentence truncation, and the
    full-text hash distinguishes the source message from those that share only some sentences.
    """

    def hash_normalized(normalized: Column) -> Column:
        unwrapped = replace(normalized, lit("\n"))
        full_text = replace(unwrapped, lit(_SENTENCE_DELIMITER))
        sentences = split(unwrapped, _SENTENCE_DELIMITER)
        lines = split(replace(normalized, lit(_SENTENCE_DELIMITER)), "\n")
        return transform(
            array_remove(
                array_distinct(concat(array(full_text), sentences, lines)), ""
            ),
            lambda part: struct(
                xxhash64(part).alias("hash"), length(part).alias("chars")
            ),
        )

    # Strip spaces with a literal replace first to avoid a regex match for every word.
    without_spaces = replace(
        regexp_replace(lower(text), _SENTENCE_END, _SENTENCE_DELIMITER), lit(" ")
    )
    return bind(regexp_replace(without_spaces, _IGNORED_CHARS, ""), hash_normalized)


def _find_parent_links(nodes_df: DataFrame) -> DataFrame:
    """Return the quoted ``parent`` and the ``quote_level`` for each reply ``node``."""
    written_df = nodes_df.select("conv_id", "node", inline("written"))
    sources_df = (
        written_df.groupBy("conv_id", "hash")
        .agg(F.min("node"))
        .toDF("place", "said", "parent")
    )
    same_passage = col("conv_id").eqNullSafe(col("place")) & (
        col("hash") == col("said")
    )
    best_match = F.max(struct(-col("level"), "chars", "parent", "level"))
    return (
        nodes_df.select("conv_id", "node", inline("quoted"))
        .join(
            store(sources_df, "authors").lookup(),
            same_passage & (col("parent") < col("node")),
        )
        .groupBy("node", "level", "parent")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            best_match["parent"].alias("parent"),
            best_match["level"].alias("quote_level"),
        )
    )


def _compute_reply_order(nodes_df: DataFrame, links: MaterializedFrame) -> DataFrame:
    """Return each ``node`` with its ``thread`` root and its depth-first ``position``.

    A first reply follows its parent, and any other follows its previous sibling's last descendant.
    This turns each thread into a linked list, which is ranked by pointer doubling.
    """
    replies = store(
        _with_previous_sibling(links.rows), "siblings", branches=count("elder")
    )
    predecessors_df = replies.rows.select("node", "parent")
    if replies.totals["branches"]:
        last_descendants_df = _find_last_descendants(replies.rows)
        later_replies_df = replies.rows.join(
            last_descendants_df.toDF("elder", "end"), "elder"
        ).select("node", "end")
        predecessors_df = (
            replies.rows.filter(col("elder").isNull())
            .select("node", "parent")
            .union(later_replies_df)
        )
    ranked_df = find_roots(nodes_df.join(predecessors_df, "node", "left"))
    return ranked_df.select("node", "root", "depth").toDF("node", "thread", "position")


def _find_last_descendants(replies_df: DataFrame) -> DataFrame:
    """Return the last depth-first node in the subtree of each reply that has a next sibling."""
    last_children_df = (
        replies_df.groupBy("parent").agg(F.max("node")).toDF("node", "parent")
    )
    prev_siblings_df = replies_df.select(
        col("elder").alias("node"), lit(True).alias("is_elder")
    ).dropna()
    child_links_df = (
        union_by_name([replies_df.select("node"), last_children_df, prev_siblings_df])
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), F.max("is_elder").alias("is_elder"))
    )
    return find_roots(child_links_df, col("is_elder")).select("node", "root")


def _with_previous_sibling(links_df: DataFrame) -> DataFrame:
    """Add each reply's previous sibling, searching its slice of node ids and then earlier ones."""
    keys = ["parent", "slice"]
    sliced_df = links_df.withColumn(
        "slice", col("node") - col("node") % _SIBLINGS_PER_SLICE
    )
    prev_slice_max = lag(F.max("node")).over(
        Window.partitionBy("parent").orderBy("slice")
    )
    boundaries_df = sliced_df.groupBy(keys).agg(prev_slice_max.alias("carried"))
    prev_in_slice = lag("node").over(Window.partitionBy(*keys).orderBy("node"))
    prev_sibling = coalesce(prev_in_slice, col("carried")).alias("elder")
    return sliced_df.join(boundaries_df, keys).select("node", "parent", prev_sibling)
