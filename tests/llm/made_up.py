"""Synthetic documents and reference implementations for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.tables import literal_table

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ra",
    "te",
    "vo",
    "pi",
    "dü",
    "sha",
    "bre",
    "on",
    "é",
    "ist",
    "gu",
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "n_tokens score threshold rejected kept component_id n_links node copies digest bundle origin tie part total"
    " load matches token_ids decoded contaminated payload original region tile text_hash toxic rows key row id content"
    " start edges lone n n_near form kind side step place layer path depth name"
).split()

INSULTS = ["zorpish", "Quaxbag!", "wuzzock"]

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'s",
    "'ll",
    "'",
    ",",
    ".",
    "!",
]
EDGE_CASE_FRAGMENTS += [
    "a",
    "the",
    "ing",
    "é",
    "ß",
    "à",
    "中",
    "😀",
    "12",
    "<|endoftext|>",
    "<|endof",
    "aaaaaaaa",
    "--------",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=90
).map("".join)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a reproducible text of random pseudowords."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "It's  a  <|endoftext|> test,\r\n\r\n   with 中文 and 😀."),
    (5, "the same row twice"),
    (5, "the same row twice"),
    (6, "one id"),
    (6, "with two texts"),
    (None, "a text without an id"),
    (7, generate_text(7, 30_000)),
    (-8, "x" * 5000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) rows, adding a language column and many extra columns."""
    return with_clashing_columns(
        literal_table(spark, rows, "doc_id long, text string").withColumn(
            "lang", F.lit("en")
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to expose name collisions with an operator's internal columns."""
    return df.selectExpr(
        "*",
        "map('made', 'up') as metadata",
        *[f"'extra' as `{name}`" for name in CLASHING_COLUMNS],
    )


def canonicalize_rows(rows: Iterable) -> list[str]:
    """Convert rows to sorted strings for order-insensitive comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def query_rows(sql: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query over one table and return its rows, asserting that the result is not empty."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        rows = connection.sql(sql).fetchall()
    assert rows
    return rows


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = (
            text[:pos]
            + rng.choice("aeiouklmnst") * num_inserted
            + text[pos + num_deleted :]
        )
    return text


def edit_distances(
    pattern: str | bytes, text: str | bytes, anywhere: bool = False
) -> list[int]:
    """Return the pattern's edit distance to each text prefix or, with ``anywhere``, the best substring ending there."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def brute_force_components(
    ids: Iterable[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return each row's component (smallest reachable id) and degree, ignoring edges to rows with a null id."""
    labels = list(ids)
    edges = [(a, b) for a, b in edges if None not in (labels[a], labels[b])]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    degrees = Counter(node for edge in edges for node in edge)
    return [(component, degrees[node]) for node, component in enumerate(labels)]


def generate_labelled_texts(count: int) -> tuple[list[str], list[int]]:
    """Generate texts and toxicity labels, inserting a nonsense insult into every fifth text."""
    labels = [int(i % 5 == 0) for i in range(count)]
    insults = [INSULTS[i % len(INSULTS)] * label for i, label in enumerate(labels)]
    return [
        f"{generate_text(i, 20 + i % 90)} {insult} {generate_text(-i - 1, 30)}"
        for i, insult in enumerate(insults, 50)
    ], labels
