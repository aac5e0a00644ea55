"""Builders for small test corpora. All text is synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "result",
    "found",
    "copies",
    "row",
    "size",
    "score",
    "spans",
    "kept",
    "node",
)


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(partitions)


def with_conflicting_columns(df):
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "pu", "ré", "so", "ti", "vu", "wa"),
):
    """Generate words from random syllables. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows covering null, blank and very long texts, null and reused IDs, and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, generate_text(1, 90)),
        (4, generate_text(2, 90)),
        (4, generate_text(2, 90)),
        (4, generate_text(3, 90)),
        (-5, "One"),
        (6, generate_text(4, 60_000)),
        (7, "a" * 300_000),
        (8, "日本語のテキスト 🙂\x00 İ ΣΑΣ x"),
    ]


def make_embeddings_df(spark, rows):
    """Build an embeddings DataFrame from ``(vec_id, vector, label)``, plus conflicting columns."""
    records = [
        (i, v.tolist() if hasattr(v, "tolist") else v, label) for i, v, label in rows
    ]
    df = spark.createDataFrame(
        records, "vec_id long, embedding array<double>, label int"
    )
    return with_conflicting_columns(df).selectExpr("*", "'mine' AS vector")


def make_invalid_vectors(dimension):
    """Return null, empty and zero vectors, and vectors with a null or non-finite element."""
    ones = [1.0] * (dimension - 1)
    malformed = (
        [*ones, last] for last in (None, float("nan"), float("inf"), float("-inf"))
    )
    return [None, [], [0.0] * dimension, *malformed]
