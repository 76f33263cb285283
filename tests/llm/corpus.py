"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n",
        " \t\r\n\x0b\x0c",
        "one",
        "Two words",
        "É é É é",
        "a\xa0b c\x1cd e f",
    ),
    *(
        "nul\0 in the text",
        "🙂 🙃 🙂🙂 ﷽ İß",
        "x" * 5000,
        " " * 700 + "end",
        "it's 'll ''re 1'd",
    ),
)

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "document",
        "Document_",
        "node",
        "other",
        "component",
        "first",
        "own",
        "cell",
        "tile",
        "label",
    ),
    *(
        "score",
        "features",
        "draw",
        "line",
        "position",
        "line_hash",
        "cleaned",
        "cleaned__a",
        "a.b",
    ),
    *(
        "matches",
        "item_id",
        "token_ids",
        "vector",
        "copies",
        "n_links",
        "payload",
        "digest",
        "part",
    ),
    *(
        "content",
        "record_id",
        "stretch",
        "start",
        "fingerprint",
        "component_id",
        "kept",
    ),
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    syllables = (
        "an be cor de en fu gal hi in jo ka lu mer no or pa que ri su ta".split()
    )

    def generate_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 3))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in rows.columns
    ]
    return rows.withColumns({name: lit(name) for name in missing_columns})


def expected_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
