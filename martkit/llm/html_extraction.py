"""Extract the main text of web pages by classifying text blocks (Kohlschütter et al., 2010).

Each page is split into a flat list of blocks. A decision tree classifies each block using the word
counts and link densities of the block and its neighbours, whether it is in the longest text run,
and four markup features. The markup features are needed to distinguish ads and user comments from
article paragraphs of the same length. Pages are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from martkit.llm.batches import apply_text_udf
from martkit.llm.decision_tree import Tree, predict_row, fit_tree
from martkit.llm.html_blocks import FEATURES, extract_block_features
from martkit.llm.html_examples import generate_example_blocks


def extract_page_blocks(html: Column) -> Column:
    """Return an array of structs with each block's ``text`` and features, ready for labelling."""
    fields = ", ".join(f"{name}: double" for name in FEATURES)

    def parse_blocks(page: str) -> list[tuple]:
        return [
            (text, *map(float, features))
            for text, features in extract_block_features(page)
        ]

    return apply_text_udf(parse_blocks, f"array<struct<text: string, {fields}>>", html)


def build_training_blocks(spark: SparkSession) -> DataFrame:
    """Build the default training set (block features and ``is_content``) from common layouts."""
    rows, labels = zip(*generate_example_blocks())
    columns = dict(zip(FEATURES, np.array(rows, float).T))
    return spark.createDataFrame(pa.table({**columns, "is_content": labels}))


def fit_block_classifier(
    training_df: DataFrame,
    max_depth: int = 10,
    min_samples_leaf: int = 8,
    max_examples: int = 100_000,
) -> Tree:
    """Fit a decision tree on a hash-based sample of at most ``max_examples`` labelled blocks.

    Rows containing nulls are dropped. If no rows remain, the tree classifies all blocks as content.
    """
    columns = [col(name).cast("double") for name in (*FEATURES, "is_content")]
    valid_df = training_df.select(*columns).dropna()
    sample = valid_df.orderBy(xxhash64(*valid_df.columns)).limit(max_examples).toArrow()
    matrix = np.column_stack([column.to_numpy() for column in sample.columns])
    return fit_tree(matrix[:, :-1], matrix[:, -1] > 0, max_depth, min_samples_leaf)


def extract_main_text(tree: Tree, html: Column) -> Column:
    """Return the blocks classified as content, in document order and separated by blank lines.

    Character references are decoded and whitespace within each block is collapsed. Returns an empty
    string for null or empty HTML and for pages without an article. Malformed markup is parsed on a
    best-effort basis, with no limit on length or nesting depth.
    """

    def extract_text(page: str) -> str:
        blocks = extract_block_features(page)
        return "\n\n".join(
            text for text, features in blocks if predict_row(tree, features)
        )

    return apply_text_udf(extract_text, "string", html)
