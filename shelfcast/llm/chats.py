"""Convert email and forum threads with quoted replies into training conversations.

Quoted passages are hashed and joined to the messages they originate from. This identifies each reply's parent,
so the quotes can be stripped. Only built-in Spark functions are used.

Conversations within a size limit are processed in a single task, so their texts and hashes are each shuffled once.
Longer conversations are linked and ordered across many tasks, with identical results.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    floor,
    get,
    inline,
    inline_outer,
    least,
    left,
    length,
    lit,
    lower,
    ltrim,
    map_from_entries,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.functions.common import let
from shelfcast.llm.batches import whole_text
from shelfcast.llm.forests import depth_first_order, paths_from_roots
from shelfcast.llm.frames import SaltedKey, materialize
from shelfcast.operators.joins import join_lookup

MIN_QUOTED_CHARS = 20
MESSAGES_PER_PART = 1024
MAX_MESSAGES_PER_TASK = 1024

# Matches the end of an attribution line such as "On Monday, Kim wrote:", in English, German, French or Spanish.
_ATTRIBUTION = r"(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió) ?: *$"

# Matches the end of a sentence or an empty line.
_PASSAGE_END = r"[.!?\n]\s"

_BY_PASSAGE = SaltedKey(["forest", "passage"], spread_by="node")


def _parse_line(line: Column) -> Column:
    """Parse a line into a struct of the raw ``line``, its quote ``level`` and its ``body`` without quote markers."""

    def build_struct(body: Column) -> Column:
        prefix = left(line, octet_length(line) - octet_length(body))
        level = length(prefix) - length(replace(prefix, lit(">")))
        return struct(line.alias("line"), level.alias("level"), body.alias("body"))

    return let(ltrim(line, lit(" \t>")), build_struct)


def _strip_quoted_lines(lines: Column) -> Column:
    """Return the message text without quoted lines and their attribution lines."""

    def is_original(line: Column, index: Column) -> Column:
        next_line = get(
            lines, index + when(get(lines, index + 1)["line"] == "", 2).otherwise(1)
        )
        is_attribution = when(
            next_line["level"] > 0, line["body"].rlike(_ATTRIBUTION)
        ).otherwise(False)
        return (line["level"] == 0) & ~is_attribution

    return btrim(array_join(F.filter(lines, is_original)["line"], "\n"), lit(" \t\n"))


def _extract_passages(lines: Column, level: Column) -> Column:
    """Return each distinct sentence's hash and length at one quote level, ignoring case, punctuation and wrapping."""

    def hash_sentence(sentence: Column) -> Column:
        cleaned = regexp_replace(replace(sentence, lit(" ")), r"[^\p{L}\p{N}]", "")
        return let(
            cleaned,
            lambda text: struct(
                xxhash64(text).alias("passage"), length(text).alias("chars")
            ),
        )

    bodies = transform(
        lines, lambda line: when(line["level"] == level, line["body"]).otherwise("")
    )
    sentences = array_remove(split(lower(array_join(bodies, "\n")), _PASSAGE_END), "")
    return F.filter(
        transform(array_distinct(sentences), hash_sentence),
        lambda passage: passage["chars"] > 0,
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into its unquoted ``text`` and its passages by quote level (``levels``); 0 is unquoted.

    ``forest`` is the conversation key, and ``node`` is the message's identifier and sort key. Both are structs, so
    joins on them match even when their fields are null.
    """
    digest = xxhash64(col("role").isNull(), "role", whole_text()).alias("digest")
    lines = col("lines")
    raw_lines = split(replace(whole_text(), lit("\r\n"), lit("\n")), "\n")

    def build_level_struct(level: Column) -> Column:
        return struct(
            level.alias("level"), _extract_passages(lines, level).alias("passages")
        )

    return messages.withColumn("lines", transform(raw_lines, _parse_line)).select(
        "conv_id",
        "forest",
        struct("conv_id", "turn", digest).alias("node"),
        "role",
        _strip_quoted_lines(lines).alias("text"),
        transform(array_distinct(lines["level"]), build_level_struct).alias("levels"),
    )


def _total_chars(passages: Column) -> Column:
    return aggregate(passages, lit(0), lambda total, passage: total + passage["chars"])


def _explode_passages(parsed: DataFrame) -> DataFrame:
    """Explode to one row per passage. A plain ``inline`` would reparse each text just to check that it has levels."""
    return (
        parsed.select("conv_id", "forest", "node", inline_outer("levels"))
        .withColumn("level_chars", _total_chars(col("passages")))
        .select("conv_id", "forest", "node", "level", "level_chars", inline("passages"))
    )


def _original_message_node() -> Column:
    return F.min(when(col("level") == 0, col("node")))


def _select_parents(candidates: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Select the best parent for each reply ``node``, given passages with their source message as ``parent``."""
    return (
        candidates.filter("level > 0 AND parent < node")
        .groupBy("conv_id", "node", "level", "level_chars", "parent")
        .agg(_total_chars(collect_set(struct("passage", "chars"))).alias("matched"))
        .filter(col("matched") >= least(lit(min_quoted_chars), col("level_chars") / 2))
        .groupBy("conv_id", "node")
        .agg(
            F.max(struct(-col("level"), "matched", "parent"))["parent"].alias("parent")
        )
    )


def _link_in_one_task(messages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Link replies in size-limited conversations. Every step and the result stay partitioned by ``conv_id``."""
    parsed = _parse_messages(messages).repartition("conv_id")
    candidates = _explode_passages(parsed).withColumn(
        "parent",
        _original_message_node().over(Window.partitionBy("conv_id", "passage")),
    )
    parent_map = map_from_entries(collect_list(struct("node", "parent")))
    links = (
        _select_parents(candidates, min_quoted_chars)
        .groupBy("conv_id")
        .agg(parent_map.alias("parents"))
    )
    sorted_messages = sort_array(collect_set(struct("node", "role", "text")))
    threads = (
        parsed.groupBy("conv_id")
        .agg(sorted_messages.alias("thread"))
        .join(links, "conv_id", "left")
    )

    def with_path(path: Column, message: Column) -> Column:
        return struct(
            path.alias("path"),
            col("parents")[message["node"]].alias("parent"),
            message.alias("message"),
        )

    ordered = sort_array(
        zip_with(
            paths_from_roots(col("thread.node"), col("parents")), "thread", with_path
        )
    )
    return threads.select(
        "conv_id", posexplode(ordered).alias("position", "one")
    ).selectExpr(
        "conv_id",
        "bigint(position) AS position",
        "one.parent",
        "size(one.path) - 1L AS depth",
        "one.message.*",
    )


def _link_across_tasks(messages: DataFrame, min_quoted_chars: int) -> DataFrame:
    """Link replies in conversations of any length, using salted joins and pointer doubling."""
    parsed = materialize(_parse_messages(messages))
    passages = _explode_passages(parsed)
    candidates = _BY_PASSAGE.join(
        passages,
        _BY_PASSAGE.aggregate(passages, _original_message_node().alias("parent")),
    )
    parents = _select_parents(candidates, min_quoted_chars).drop("conv_id")
    positions = depth_first_order(
        materialize(
            parsed.select("forest", "node").distinct().join(parents, "node", "left")
        )
    )
    return (
        parsed.select("conv_id", "node", "role", "text")
        .dropDuplicates(["node"])
        .join(positions, "node")
    )


def _link_by_length(
    messages: DataFrame, min_quoted_chars: int, in_one_task: int
) -> list[DataFrame]:
    """Return one DataFrame of linked messages for short conversations, and another for the rest, if any."""
    messages = messages.select(
        "conv_id", struct("conv_id").alias("forest"), "turn", "role", "text"
    )
    sizes = messages.groupBy("forest").count()
    long_conversations = materialize(
        sizes.filter((col("count") > in_one_task) | col("forest.conv_id").isNull())
    )
    if n_long := long_conversations.count():
        with_counts = join_lookup(
            messages, long_conversations, ["forest"], "turn", "left", n_long
        )
        linked = [
            _link_in_one_task(with_counts.filter("count IS NULL"), min_quoted_chars),
            _link_across_tasks(
                with_counts.filter("count IS NOT NULL"), min_quoted_chars
            ),
        ]
    else:
        linked = [_link_in_one_task(messages, min_quoted_chars)]
    parent_turn = col("parent.turn").alias("parent_turn")
    return [
        df.select(
            "conv_id", "position", "node.turn", parent_turn, "depth", "role", "text"
        )
        for df in linked
    ]


def link_replies(
    messages: DataFrame,
    min_quoted_chars: int = MIN_QUOTED_CHARS,
    in_one_task: int = MAX_MESSAGES_PER_TASK,
) -> DataFrame:
    """Link replies and strip quotes, returning one row per distinct ``conv_id``, ``turn``, ``role`` and ``text``.

    Lines starting with ">" are quotes, with one nesting level per marker. A message's parent is the earlier message
    in its conversation that originated most of its outermost traceable quote; ties go to the latest. A match requires
    ``min_quoted_chars`` alphanumeric characters in whole sentences, or half of the quote. ``parent_turn`` identifies
    the parent, ``depth`` is the depth in the reply tree, and ``position`` is the index in depth-first order: every
    message is followed by its replies, and siblings and roots are ordered by turn.

    Input rows are deduplicated. Null turns sort first, ties on turn are broken by a content hash, and rows with a
    null ``conv_id`` form one conversation. Null or quote-only texts become empty. Other columns are ignored.
    Conversations with more than ``in_one_task`` rows are distributed across tasks, which affects only the query plan.
    """
    return reduce(
        DataFrame.union, _link_by_length(messages, min_quoted_chars, in_one_task)
    )


def format_conversations(
    linked: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate ``link_replies`` output into one row per ``conv_id`` and ``part``, with ``messages`` and ``text``.

    Conversations are split into parts of at most ``messages_per_part`` messages to bound the row size. In the text,
    each message follows a "<|role|>" line, with null roles rendered as "unknown". ``n_replies`` counts the
    messages that have a parent.
    """
    message = struct("position", "turn", "parent_turn", "depth", "role", "text")
    parts = linked.groupBy(
        "conv_id", floor(col("position") / messages_per_part).alias("part")
    ).agg(
        count("*").alias("n_messages"),
        count_if(col("depth") > 0).alias("n_replies"),
        sort_array(collect_list(message)).alias("messages"),
    )

    def render_message(msg: Column) -> Column:
        return concat(
            lit("<|"), coalesce(msg["role"], lit("unknown")), lit("|>\n"), msg["text"]
        )

    return parts.withColumn(
        "text", array_join(transform("messages", render_message), "\n")
    )


def build_conversations(
    messages: DataFrame,
    min_quoted_chars: int = MIN_QUOTED_CHARS,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Combine ``link_replies`` and ``format_conversations``, avoiding a second shuffle of short conversations."""
    linked = _link_by_length(messages, min_quoted_chars, MAX_MESSAGES_PER_TASK)
    return reduce(
        DataFrame.union, (format_conversations(df, messages_per_part) for df in linked)
    )
