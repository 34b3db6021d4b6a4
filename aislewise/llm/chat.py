"""Format chat transcripts as training text with a loss mask, and parse them back, using only Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are merged into one
message, with ``<|im_sep|>`` between their texts. Within a text, a ``<`` followed by ``|`` or a backslash is
escaped by inserting a backslash after it, so no text can contain a special token. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.tables import sanitize_text
from aislewise.operators.joins import lookup
from aislewise.operators.ranking import with_running_totals
from aislewise.session import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"
_CHARS_PER_CHUNK = 1024


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    part_turns: int = 1024,
    part_bytes: int = 1 << 24,
) -> DataFrame:
    """Format conversation turns as training text with loss spans.

    Returns ``conv_id``, ``is_split``, ``part``, ``open_role``, ``n_messages``, ``formatted`` and ``loss_spans``.

    A loss span is the 0-based start and the length, in code points, of one text from ``trained_role``.
    A conversation with more than ``part_turns`` turns or ``part_bytes`` of text is split into several
    rows, numbered by ``part``, so it need not fit in one task. Concatenating the parts gives the unsplit text.
    Turns are never split, but messages can be: the next part then starts mid-message, with ``open_role`` set.

    Turns are ordered by ``turn`` with nulls last, and ties are broken by role and text. Duplicate rows are
    kept. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Empty input returns no rows, and other columns are ignored.
    """
    turn = F.struct(
        F.isnull("turn").alias("unplaced"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    parts_df = _assign_parts(
        turns_df.select("conv_id", turn.alias("turn")), part_turns, part_bytes
    )
    group_cols = ["conv_id", "is_split", "part", "open_role", "stays_open"]
    grouped_df = parts_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    messages_df = grouped_df.select(
        *group_cols, _merge_consecutive_turns(F.col("turns")).alias("messages")
    )
    is_continuation = F.col("open_role").isNotNull()
    initial_offset = -F.coalesce(
        F.length(_message_header(F.url_encode("open_role"))), F.lit(0)
    )

    def render_message(message: Column, index: Column) -> Column:
        header = F.when(is_continuation & (index == 0), "").otherwise(
            _message_header(message["role"])
        )
        terminator = F.when(
            F.col("stays_open") & (index == F.size("messages") - 1), SEPARATOR
        ).otherwise(END)
        return F.concat(header, F.array_join(message["texts"], SEPARATOR), terminator)

    return messages_df.select(
        *group_cols[:-1],
        (F.size("messages") - is_continuation.cast("int")).alias("n_messages"),
        F.array_join(F.transform("messages", render_message), "").alias("formatted"),
        _compute_loss_spans(F.col("messages"), trained_role, initial_offset).alias(
            "loss_spans"
        ),
    )


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation, or one part of it, into an array of ``(role, text)`` structs."""
    if open_role is not None:
        formatted = F.concat_ws("", _message_header(F.url_encode(open_role)), formatted)

    def parse_message(header_and_body: Column) -> Column:
        role = F.url_decode(F.substr(header_and_body[0], F.lit(len(START) + 1)))
        texts = F.split(header_and_body[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(
                role.alias("role"), _unescape_text(text).alias("text")
            ),
        )

    messages = F.array_remove(
        F.split(formatted, rf"{re.escape(END)}|{re.escape(SEPARATOR)}\z"), ""
    )
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, "\n", 2)),
            parse_message,
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    chunk_size = _CHARS_PER_CHUNK

    def extract_span(chunks: Column, span: Column) -> Column:
        first, count = (
            F.floor(span[field] / chunk_size).cast("int")
            for field in ("start", "length")
        )
        covering_text = F.array_join(
            F.transform(
                F.sequence(first, first + count + 1), lambda i: F.get(chunks, i)
            ),
            "",
        )
        return _unescape_text(
            F.substr(covering_text, span["start"] % chunk_size + 1, span["length"])
        )

    # Indexing by code point scans from the start of the string, so split the text into short chunks once.
    chunked = F.array(
        F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{chunk_size}}}+"), 0)
    )
    texts = F.transform(
        chunked,
        lambda chunks: F.transform(loss_spans, lambda span: extract_span(chunks, span)),
    )
    return F.array_join(texts[0], "")


def _assign_parts(turns_df: DataFrame, part_turns: int, part_bytes: int) -> DataFrame:
    """Assign a part number to each turn. Only oversized conversations need cross-partition running totals."""
    turn_size = F.greatest(F.octet_length("turn.text"), F.lit(part_bytes // part_turns))
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    sizes_df = keyed_df.groupBy("conversation").agg(F.sum(turn_size).alias("total"))
    oversized_df = materialize(sizes_df.filter(F.col("total") > part_bytes))
    unsplit_cols = [
        "conv_id",
        "turn",
        F.lit(False).alias("is_split"),
        F.lit(0).cast("long").alias("part"),
    ]
    unsplit_cols += [
        F.lit(None).cast("string").alias("open_role"),
        F.lit(False).alias("stays_open"),
    ]
    if oversized_df.isEmpty():
        return turns_df.select(*unsplit_cols)
    joined_df = lookup(keyed_df, oversized_df, ["conversation"], "left")
    oversized_turns_df = joined_df.filter("total is not null").withColumn(
        "origin", F.spark_partition_id()
    )
    cumulative_df = with_running_totals(
        oversized_turns_df, ["conv_id"], ["turn", "origin"], {"load": turn_size}
    )
    parts_df = cumulative_df.withColumn(
        "part", F.floor((F.col("load_running") - turn_size) / part_bytes)
    )
    split_df = parts_df.join(
        _find_message_continuations(parts_df), ["conversation", "part"]
    )
    split_cols = ["conv_id", "turn", F.lit(True), "part", "open_role", "stays_open"]
    return (
        joined_df.filter("total is null")
        .select(*unsplit_cols)
        .union(split_df.select(*split_cols))
    )


def _find_message_continuations(parts_df: DataFrame) -> DataFrame:
    """For each part, return the role of any message it continues and whether its last message continues in the next."""
    window = Window.partitionBy("conversation").orderBy("part")
    boundary_roles = F.min("turn")["role"].alias("first"), F.max("turn")["role"].alias(
        "last"
    )
    roles_df = parts_df.groupBy("conversation", "part").agg(*boundary_roles)
    return roles_df.select(
        "conversation",
        "part",
        F.when(F.lag("last").over(window) == F.col("first"), F.col("first")).alias(
            "open_role"
        ),
        F.lead("first").over(window).eqNullSafe(F.col("last")).alias("stays_open"),
    )


def _escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def _unescape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Convert sorted turns to escaped messages, merging consecutive turns with the same role."""

    def to_message(turn: Column) -> Column:
        return F.struct(
            F.url_encode(turn["role"]).alias("role"),
            F.array(_escape_text(turn["text"])).alias("texts"),
        )

    def merge_or_append(messages: Column, message: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        extended_last = last.withField(
            "texts", F.concat(last["texts"], message["texts"])
        )
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), extended_last
        )
        return F.when(last["role"] == message["role"], merged).otherwise(
            F.array_append(messages, message)
        )

    return F.aggregate(
        F.transform(turns, to_message),
        F.array().cast(_MESSAGES_SCHEMA),
        merge_or_append,
    )


def _message_header(encoded_role: Column) -> Column:
    return F.concat(F.lit(START), encoded_role, F.lit("\n"))


def _compute_loss_spans(
    messages: Column, trained_role: str, initial_offset: Column
) -> Column:
    """Compute loss spans by folding over the messages, accumulating the current position and the spans."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def accumulate_message(state: Column, message: Column) -> Column:
        is_trained_role = message["role"] == F.url_encode(F.lit(trained_role))

        def accumulate_text(acc: Column, length: Column) -> Column:
            span = F.struct(acc["position"].alias("start"), length.alias("length"))
            spans = F.when(
                is_trained_role, F.array_append(acc["spans"], span)
            ).otherwise(acc["spans"])
            return make_state(acc["position"] + length + len(SEPARATOR), spans)

        return F.aggregate(
            F.transform(message["texts"], lambda text: F.length(text)),
            make_state(
                state["position"] + len(START) + F.length(message["role"]) + 1,
                state["spans"],
            ),
            accumulate_text,
            lambda acc: make_state(
                acc["position"] - len(SEPARATOR) + len(END), acc["spans"]
            ),
        )

    return F.aggregate(
        messages,
        make_state(initial_offset, F.array().cast(_SPANS_SCHEMA)),
        accumulate_message,
    )["spans"]
