"""Helpers to generate synthetic text and to create and collect small DataFrames."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Input column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row record place node bucket tile host wrapper draw key segment offset count queue weight "
    "language centre results removed block number learned owner seed _salt _range"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def words(seed, count):
    """Generate random words of two to four syllables, so that duplicates are rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(words(seed, count))


def replace_words(text, positions, seed):
    """Replace the words at the given positions with random words."""
    tokens = text.split(" ")
    for position, word in zip(positions, words(f"edit {seed}", len(positions))):
        tokens[position] = word
    return " ".join(tokens)


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)))


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_colliding_columns(rows, *extra_names):
    """Add columns with colliding names, one with special characters, and any ``extra_names``."""
    extra_exprs = [
        f"'kept' AS `{name}`" for name in (*COLLIDING_COLUMNS, "a.b c", *extra_names)
    ]
    return rows.selectExpr("*", "map(1, 2) AS unsortable", *extra_exprs)


def records(rows):
    return rows.toArrow().to_pylist()


def collect_by_id(rows, key="doc_id"):
    return {row[key]: row for row in records(rows)}


def assert_colliding_columns_preserved(rows):
    assert rows
    assert all(
        row[name] == "kept" for row in rows for name in (*COLLIDING_COLUMNS, "a.b c")
    )


def reference_connected_components(num_nodes, has_edge):
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for dst in range(num_nodes):
        for src in range(dst):
            if labels[src] != labels[dst] and has_edge(src, dst):
                low, high = sorted((labels[src], labels[dst]))
                labels = [low if label == high else label for label in labels]
    return labels
