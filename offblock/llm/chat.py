"""Build training conversations from reply trees using only DataFrame functions.

Pointer jumping with self-joins doubles the ancestor distance on each pass, so a few passes compute
the length and score of every root-to-leaf path. Only the selected paths are expanded and joined to
their message texts. No tree is ever collected into a single task, however many replies it has.
"""

import codecs
import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    desc,
    encode,
    first,
    floor,
    inline,
    isnull,
    left,
    length,
    lit,
    nanvl,
    nullif,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from offblock.llm.tables import store
from offblock.sources.workspace import temporary_dir

_MESSAGE_KEY = ["tree", "message_id"]
_CONTENT_KEY = ["tree", "content"]
_TURNS_PER_CHUNK = 4096
_SORT_PREFIX_CHARS = 16


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as opening, role, separator, text and closing.

    The three markers, stripped of surrounding whitespace, are control strings. Any occurrence in a
    role or text is escaped with a backslash after its first character, and literal backslashes are
    doubled. This prevents a text from injecting a turn and keeps the escaping reversible.
    """

    opening: str = "### "
    separator: str = " ###\n"
    closing: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (self.opening, self.separator, self.closing):
            overlaps_itself = any(
                marker.endswith(marker[:n]) for n in range(1, len(marker))
            )
            if len(marker.strip()) < 2 or "\\" in marker or overlaps_itself:
                raise ValueError(
                    f"{marker!r} cannot be told apart from the text beside it"
                )

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        markers = (self.opening, self.separator, self.closing)
        control_pattern = "|".join(re.escape(marker.strip()) for marker in markers)
        return regexp_replace(text, rf"(?s)(?={control_pattern}|\\).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def split_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.opening) + 1))
            return split(body, re.escape(self.separator), 2)

        def unescape_turn(fields: Column) -> Column:
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        turns = array_remove(split(formatted, re.escape(self.closing)), "")
        return transform(transform(turns, split_turn), unescape_turn)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span from a formatted conversation.

        Locating a code point in UTF-8 needs a linear scan; fixed-width UTF-32 allows random access.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = utf32.substr(4 * span["start"] + 1, 4 * span["length"])
            return self.unescape(
                decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        encoded_once = array(encode(formatted, "UTF-32"))
        return transform(
            encoded_once,
            lambda utf32: transform(spans, lambda s: extract_span(utf32, s)),
        )[0]


class Messages(NamedTuple):
    """Reply trees with the structure separated from the texts, which path finding does not need.

    ``links`` has ``tree``, ``message_id``, ``parent_id``, ``score`` and the ``content`` hash.
    ``texts`` has the ``role`` and ``text`` for each tree and hash, and may contain duplicates.
    """

    links: DataFrame
    texts: DataFrame
    unbranched: bool = False

    @classmethod
    def of(cls, messages: DataFrame) -> "Messages":
        """Build reply trees from messages with the schema described in ``format_reply_trees``."""
        score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
        rows = _with_content_hash(
            messages.dropna(subset="message_id"), "message_id", "parent_id", score
        )
        best = F.max(struct("score", "parent_id", "content")).alias("best")
        return cls(
            rows.groupBy(*_MESSAGE_KEY).agg(best).select(*_MESSAGE_KEY, "best.*"), rows
        )


def turns_to_reply_trees(turns: DataFrame) -> Messages:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to one-branch trees.

    Rows are ordered by ``turn`` (nulls last), then by role, text prefix and content hash. Duplicate
    rows are kept. Row numbers are computed per chunk of turns, so a very long conversation is
    spread across many tasks.
    """
    rows = _with_content_hash(turns, "turn")
    chunk_key = struct("tree", floor(col("turn") / _TURNS_PER_CHUNK).alias("number"))
    text_prefix = left("text", lit(_SORT_PREFIX_CHARS)).alias("start")
    chunked = rows.select(
        chunk_key.alias("stretch"), "turn", "role", text_prefix, "content"
    )
    chunk_sizes = chunked.groupBy("stretch").agg(count("*").alias("size"))
    offset_window = Window.partitionBy("stretch.tree").orderBy(
        asc_nulls_last("stretch.number")
    )
    chunk_offsets = chunk_sizes.select(
        "stretch", (F.sum("size").over(offset_window) - col("size")).alias("before")
    )
    turn_window = Window.partitionBy("stretch").orderBy(
        "turn", "role", "start", "content"
    )
    position = col("before") + row_number().over(turn_window)
    links = chunked.join(chunk_offsets, "stretch").select(
        "stretch.tree",
        position.alias("message_id"),
        nullif(position - 1, lit(0)).alias("parent_id"),
        lit(0.0).alias("score"),
        "content",
    )
    return Messages(links, rows, unbranched=True)


def _with_content_hash(rows: DataFrame, *kept: str | Column) -> DataFrame:
    filled_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    keyed = rows.select(struct("conv_id").alias("tree"), *kept, *filled_columns)
    return keyed.withColumn("content", xxhash64("role", "text"))


def format_reply_trees(
    messages: DataFrame | Messages,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    max_turns: int | None = None,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    The input has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean score, then by length, then by the smaller leaf id. The result has
    ``conv_id``, ``branch`` (the 1-based rank), ``leaf_id``, ``score``, ``n_turns``, the
    ``formatted`` text, and ``loss_spans``: the 0-based ``start`` and the ``length``, in code
    points, of each text from a trained role. If ``max_turns`` is set, longer paths are split into
    several rows with a 0-based ``piece`` number; otherwise each path must fit in a single row.

    A null role or text is treated as empty, a null or NaN score as 0, and a null ``conv_id`` as a
    regular key. A message with a null or missing parent is a root. Messages are deduplicated by id,
    keeping the highest score. Messages without an id, or whose ancestors form a cycle, are dropped.
    Empty input gives an empty result, and other columns are ignored.
    """
    links, texts, unbranched = (
        messages if isinstance(messages, Messages) else Messages.of(messages)
    )
    with temporary_dir(links.sparkSession, "reply-trees") as scratch_dir:
        nodes = store(links, scratch_dir)
        root_paths, jump_tables = _compute_root_paths(nodes, scratch_dir)
        path_nodes = _expand_leaf_paths(
            _select_top_leaves(root_paths, nodes, branches), jump_tables
        ).join(nodes, _MESSAGE_KEY)
        path_nodes = store(path_nodes.select(*_CONTENT_KEY, "path", "place"))

    combined = path_nodes.unionByName(
        texts.select(*_CONTENT_KEY, "role", "text"), allowMissingColumns=True
    )
    if unbranched and not max_turns:
        # Each tree becomes one row, so partitioning by tree now avoids shuffling the texts again.
        combined = combined.repartition("tree")
    text_first_window = Window.partitionBy(*_CONTENT_KEY).orderBy("place")
    fill_window = text_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_text = combined.withColumn(
        "own", first(struct("role", "text")).over(fill_window)
    )
    piece = floor(col("place") / max_turns) if max_turns else lit(0)
    turns = with_text.dropna(subset="place").select("tree", "path", "place", "own.*")
    return _apply_template(turns.withColumn("piece", piece.cast("long")), template)


def _compute_root_paths(
    nodes: DataFrame, scratch_dir: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Compute the ``length`` and ``total`` score of the path from the root to each message.

    Also returns the jump tables: table k maps a message to its ancestor 2 ** k levels ``above``.
    """
    existing_ids = nodes.selectExpr("tree", "message_id AS parent_id", "true AS found")
    paths = nodes.join(existing_ids, ["tree", "parent_id"], "left").select(
        *_MESSAGE_KEY,
        when(col("found"), col("parent_id")).alias("above"),
        lit(1).cast("long").alias("length"),
        col("score").alias("total"),
    )
    paths = store(paths, scratch_dir)
    resolved = paths.filter("above IS NULL")
    jump_tables = []
    # If no message reaches its root in a pass, all remaining paths lead into cycles.
    while all(paths.agg(count("above"), count_if(isnull("above"))).first()):
        unresolved = paths.filter("above IS NOT NULL")
        jump_tables.append(unresolved.select(*_MESSAGE_KEY, "above"))
        ancestors = resolved.union(unresolved).toDF(
            "tree", "above", "next", "more_length", "more_total"
        )
        paths = unresolved.join(ancestors, ["tree", "above"]).select(
            *_MESSAGE_KEY,
            col("next").alias("above"),
            (col("length") + col("more_length")).alias("length"),
            (col("total") + col("more_total")).alias("total"),
        )
        paths = store(paths, scratch_dir)
        resolved = resolved.union(paths.filter("above IS NULL"))
    return resolved, jump_tables


def _select_top_leaves(
    root_paths: DataFrame, nodes: DataFrame, branches: int
) -> DataFrame:
    """Select each tree's top leaves. The rank limit lets each task shuffle only its local best."""
    parent_ids = nodes.select("tree", col("parent_id").alias("message_id")).distinct()
    leaves = root_paths.join(parent_ids, _MESSAGE_KEY, "left_anti").select(
        *_MESSAGE_KEY, "length", (col("total") / col("length")).alias("score")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("score"), desc("length"), "message_id"
    )
    ranked = leaves.withColumn("branch", row_number().over(rank_window))
    return ranked.filter(col("branch") <= branches)


def _expand_leaf_paths(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Return every message on the path to each leaf, with its 0-based position in ``place``.

    Uses binary lifting: each distance from the leaf is a unique sum of power-of-two jumps.
    """
    path = struct("branch", col("message_id").alias("leaf_id"), "score").alias("path")
    path_nodes = leaves.select(
        "tree", path, "message_id", (col("length") - 1).alias("place")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("message_id", "place")
        ancestor = struct(
            col("above").alias("message_id"), (col("place") - 2**level).alias("place")
        )
        joined = path_nodes.join(jump_table, _MESSAGE_KEY, "left")
        path_nodes = joined.select(
            "tree", "path", inline(array(current, ancestor))
        ).filter("place >= 0")
    return path_nodes


def _apply_template(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    # Including the score in these keys would make Spark reshuffle the texts after the window.
    example_key = ["tree", "branch", "piece"]
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    escaped = turns.withColumn("branch", col("path.branch")).select(
        *example_key,
        "path",
        "place",
        concat(lit(template.opening), role, lit(template.separator)).alias("head"),
        text.alias("text"),
        col("role").isin(*template.trained_roles).alias("trained"),
    )
    turn = concat("head", "text", lit(template.closing))
    turn_end = F.sum(length(turn)).over(
        Window.partitionBy(*example_key).orderBy("place")
    )
    text_start = turn_end - len(template.closing) - length("text")
    span = struct(text_start.cast("int").alias("start"), length("text").alias("length"))
    with_spans = escaped.select(
        *example_key,
        "path",
        struct("place", turn.alias("text")).alias("turn"),
        when(col("trained"), span).alias("span"),
    )
    examples = with_spans.groupBy(*example_key).agg(
        first("path").alias("path"),
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list("turn"))["text"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )
    return examples.select(
        "tree.*", "path.*", "piece", "n_turns", "formatted", "loss_spans"
    )


def audit_formatted(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for validating them against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped texts under the loss mask, joined without a separator.
    """
    formatted = col("formatted")
    parsed = conversations.select(
        "conv_id",
        "branch",
        "piece",
        template.read_turns(formatted).alias("turns"),
        array_join(template.read_spans(formatted, col("loss_spans")), "").alias("loss"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "branch",
        "piece",
    )
