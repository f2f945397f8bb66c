"""Incremental token counting: tokenize a corpus once, then re-encode only the edited regions.

`count_tokens` gives every document a `token_tree`, an ordinary column that can be stored with the corpus. Each later
cleaning step passes its edits to `edit_texts`, which returns the new texts with their trees and exact counts.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode, struct

from ordermill.llm.corpus import text_or_empty
from ordermill.llm.tasks import make_batched_udf
from ordermill.llm.token_tree import TokenTree, apply_edits, split_into_leaves
from ordermill.llm.tokenizer import (
    CACHE_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)

# Shorter leaves make edits cheaper and trees larger.
LEAF_CHARS = 128
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct({name: pa.list_(pa.int32()) for name in TokenTree._fields})


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Add `n_tokens` and `token_tree` to `docs`, using a byte-level BPE tokenizer without adding special tokens.

    A null or empty text has no tokens. Rows are counted independently, regardless of id. Other columns are preserved.
    """
    definition = _get_tokenizer_broadcast(docs.sparkSession, tokenizer_file)

    @arrow_udf(_TREE_SCHEMA)
    def build_trees(texts: pa.Array) -> pa.Array:
        leaves_per_text = [
            split_into_leaves(text, leaf_chars) for text in texts.to_pylist()
        ]
        counts = _get_encoder(definition).count(
            [leaf for leaves in leaves_per_text for leaf in leaves]
        )
        counts_per_text = np.split(counts, np.cumsum(list(map(len, leaves_per_text))))
        trees = [
            TokenTree.over(list(map(len, leaves)), tokens)
            for leaves, tokens in zip(leaves_per_text, counts_per_text, strict=False)
        ]
        return pa.array(trees, _TREE_ARROW_TYPE)

    return _with_token_counts(
        docs.withColumn("token_tree", build_trees(text_or_empty()))
    )


def edit_texts(
    counted_docs: DataFrame,
    edits: Column,
    tokenizer_file: str | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply `edits` to the output of `count_tokens` or of this function. The tokenizer must be the same.

    `edits` is an array of (start, end, replacement), in code points of the current text, end exclusive.
    `text`, `n_tokens` and `token_tree` are updated, and `n_reencoded_chars` is the number of characters re-encoded.

    Edits are applied in (start, end) order, with ties in array order. Positions are clamped to the text bounds and to
    the end of the previous edit, so overlapping edits remove their union and insert both replacements. A null
    replacement is treated as empty, and an edit with a null position is ignored. A row without edits is unchanged, even
    if its text is null. The job fails if a tree's character count does not match the length of its text.
    """
    definition = _get_tokenizer_broadcast(counted_docs.sparkSession, tokenizer_file)
    edit_udf = make_batched_udf(
        partial(_edit_document, definition=definition, leaf_chars=leaf_chars),
        f"struct<text: string, token_tree: {_TREE_SCHEMA}, n_reencoded_chars: long>",
    )
    # The explode stops the optimizer from inlining the caller's expression into the UDF's arguments.
    with_edits = counted_docs.select(
        struct("*").alias("doc"), explode(array(edits)).alias("edits")
    )
    edited = with_edits.select(
        "doc", edit_udf("doc.text", "doc.token_tree", "edits").alias("edited")
    )
    doc = col("doc")
    for name in ("text", "token_tree", "n_reencoded_chars"):
        doc = doc.withField(name, col("edited")[name])
    return _with_token_counts(edited.select(doc.alias("doc")).select("doc.*"))


def _with_token_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))


def _get_tokenizer_broadcast(
    spark: SparkSession, tokenizer_file: str | None
) -> Broadcast:
    definition = broadcast_tokenizer(spark, tokenizer_file)
    if not _get_encoder(definition).splits_at_spaces:
        raise ValueError(
            "Edit-aware counting needs a byte-level BPE tokenizer without a normalizer or a prefix space"
        )
    return definition


def _get_encoder(definition: Broadcast) -> Encoder:
    """Return an encoder with a reduced cache size.

    A task runs one Python worker for counting and one per round of edits, and they all share the task's memory.
    """
    return encoder_for(definition.value, CACHE_BYTES // 4)


def _edit_document(
    text: str | None,
    stored_tree: dict,
    edits: list | None,
    definition: Broadcast,
    leaf_chars: int,
) -> tuple:
    tree = TokenTree(**stored_tree)
    if tree.chars[1] != len(text or ""):
        raise ValueError("A text has changed since its tokens were counted")
    if not (edits := _sort_and_validate_edits(edits or [], tree.chars[1])):
        return text, tree, 0
    text, n_reencoded_chars = apply_edits(
        text or "", tree, edits, _get_encoder(definition).count, leaf_chars
    )
    return text, tree, n_reencoded_chars


def _sort_and_validate_edits(
    edits: Iterable[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    raw_edits = [tuple(edit.values()) for edit in edits if edit]
    sorted_edits, last_end = [], 0
    for start, end, replacement in sorted(
        (edit for edit in raw_edits if None not in edit[:2]), key=lambda edit: edit[:2]
    ):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        sorted_edits.append((start, last_end, replacement or ""))
    return sorted_edits
