"""Convert conversations into training examples, one per reply.

An example contains a reply and all preceding turns, with the loss mask covering only that reply.
Each reply is therefore trained on exactly once, at the end of its context, as at inference time.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.texts import null_to_empty
from edgeframe.plans.settings import max_tasks


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    Markers inside a role or text, including already escaped ones, are escaped by inserting a
    backslash after their first character. This prevents turn injection; other text is unchanged.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers, prefix = astuple(self), self.opening[:1]
        pattern = rf"{re.escape(prefix)}[^{re.escape(prefix)}\\]+"
        has_overlap = sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers)
        if (
            prefix == "\\"
            or has_overlap
            or not all(re.fullmatch(pattern, marker) for marker in markers)
        ):
            raise ValueError(
                "markers must share a first character that occurs nowhere else in them, "
                "hold no backslash, and not begin with one another"
            )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._before_marker(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._before_marker(r"\\"), "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Format a single turn, escaping its role and text."""
        opening, separator, closing = map(F.lit, astuple(self))
        return F.concat(
            opening, self.escape(role), separator, self.escape(text), closing
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``(role, text)`` structs."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.separator, 1)
            text = F.substring_index(
                F.substring_index(body, self.separator, -1), self.closing, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        bodies = F.filter(
            F.split(formatted, re.escape(self.opening)), lambda _, i: i > 0
        )
        return F.transform(bodies, parse_turn)

    def _before_marker(self, escape_pattern: str) -> str:
        suffixes = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        return rf"({re.escape(self.opening[0])}){escape_pattern}(?=\\*+(?:{suffixes}))"


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 256,
) -> DataFrame:
    """Return ``(conv_id, n_turns, is_last, text, loss_start, loss_end, is_spread)`` per reply.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. An example contains the first
    ``n_turns`` turns; ``is_last`` is true if that is the whole conversation. The loss mask covers
    the reply's escaped text without markers, as zero-based, end-exclusive code point offsets. With
    ``keep_unanswered``, a conversation that does not end with a reply gets a final example with an
    empty loss mask.

    A null role or text is treated as empty. Turns are sorted by ``turn`` (nulls last), then role
    and text. Duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` are dropped,
    and extra columns are ignored. The aggregation collects one conversation per row, which is no
    more than its last example must hold anyway. Examples from long conversations are repartitioned
    across tasks and flagged ``is_spread``; all others stay partitioned by conversation.
    """
    content_columns = [null_to_empty(name).alias(name) for name in ("role", "text")]
    sortable_turn = F.struct(F.col("turn").isNull(), "turn", *content_columns)
    conversations = (
        turns.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(sortable_turn)).alias("turns"))
    )

    def build_boundary(turn: Column, i: Column) -> Column:
        reply_chars = F.when(
            turn["role"] == trained_role, F.length(template.escape(turn["text"]))
        )
        return F.struct((i + 1).alias("n_turns"), reply_chars.alias("reply_chars"))

    def is_example_boundary(boundary: Column) -> Column:
        is_last = boundary["n_turns"] == F.size("turns")
        return boundary["reply_chars"].isNotNull() | (is_last & F.lit(keep_unanswered))

    rendered = conversations.select(
        "conv_id",
        F.size("turns").alias("all_turns"),
        F.transform(
            "turns", lambda turn: template.render(turn["role"], turn["text"])
        ).alias("parts"),
        F.filter(F.transform("turns", build_boundary), is_example_boundary).alias(
            "endings"
        ),
    )
    examples = _split_long_conversations(rendered, examples_per_task).select(
        "*", F.inline("endings")
    )
    examples = examples.withColumn(
        "text", F.array_join(F.slice("parts", 1, "n_turns"), "")
    )
    loss_end = F.length("text") - len(template.closing)
    return examples.select(
        "conv_id",
        "n_turns",
        (F.col("n_turns") == F.col("all_turns")).alias("is_last"),
        "text",
        (loss_end - F.zeroifnull("reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_spread",
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return template.unescape(F.substring("text", start + 1, end - start))


def conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate examples into one row per conversation for reconciliation against the source.

    ``n_turns`` and ``turns_sha256`` (hashing role, newline, text, newline per turn) come from the
    example that contains all turns. ``loss_chars`` and ``loss_sha256`` cover the target replies in
    order. ``formatted_chars`` and ``n_examples`` are totals over the conversation's examples.
    """
    # Aggregate separately so that examples still partitioned by conversation avoid another shuffle.
    colocated, repartitioned = (
        examples.filter(F.col("is_spread") == flag) for flag in (False, True)
    )
    return _compute_digests(colocated, template).union(
        _compute_digests(repartitioned, template)
    )


def _compute_digests(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
        F.struct("n_turns", extract_loss_text(template).alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(
            F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256)
        ).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _split_long_conversations(conversations: DataFrame, chunk_size: int) -> DataFrame:
    """Split the ``endings`` of long conversations into chunks and repartition them across tasks."""
    is_long = F.col("all_turns") > chunk_size
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("endings"), F.lit(1)), F.lit(chunk_size)
    )
    chunks = (
        conversations.filter(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("endings", F.slice("endings", "first", chunk_size))
        .repartition(max_tasks(conversations.sparkSession), "conv_id", "first")
    )
    colocated = conversations.filter(~is_long).withColumn("is_spread", F.lit(False))
    return colocated.unionByName(
        chunks.drop("first").withColumn("is_spread", F.lit(True))
    )
