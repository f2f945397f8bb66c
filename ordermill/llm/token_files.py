"""Write and read a corpus as entropy-coded token ids.

A token directory contains two Parquet tables, so that Spark can commit it safely to any file system:

- `frequencies` (`id`, `frequency`) is the frequency table shared by all blocks, computed over the whole corpus.
- `blocks` has one row per block of whole documents: `start` (its global token offset), the `doc_ids` and `lengths` of
  its documents, `first_doc_id` and `last_doc_id` for data skipping, and `coded`, the block encoded by `rans`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.corpus import text_or_empty
from ordermill.llm.offsets import range_partition, assign_offsets
from ordermill.llm.rans import FrequencyTable, decode_block, encode_block
from ordermill.llm.tasks import prepare_workers
from ordermill.llm.tokenizer import encoder_for, broadcast_tokenizer
from ordermill.sources.scratch import scratch_scope

_FREQUENCY_SCHEMA = "id long, frequency long"
_BLOCK_SCHEMA = "start long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>, coded binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    block_tokens: int = 1 << 20,
) -> None:
    """Tokenize every text, append `end_id`, and write the ids to a new token directory in ascending `doc_id` order.

    A block ends with the document that reaches `block_tokens`, so a very long text produces an oversized block. A null
    or empty text is encoded as just `end_id`. Null ids sort last, ties on id are broken by a hash of the text, and
    duplicate rows are all written. Empty input produces a directory with no blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_file)
    encoder = encoder_for(definition.value)
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"{end_id} is not an id of this vocabulary")
    end_id_bytes = np.array(end_id, encoder.id_type).tobytes()

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pc.binary_join_element_wise(
            encoder_for(definition.value).encode(batch["text"]), end_id_bytes, b""
        )
        lengths = pc.divide(pc.binary_length(ids), len(end_id_bytes)).cast(pa.int64())
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "length": lengths}
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = range_partition(texts, col("doc_id"), xxhash64("text"))
    with scratch_scope(spark):
        tokenized = assign_offsets(
            partitioned,
            "length",
            (tokenize, StructType.fromDDL("doc_id long, ids binary, length long")),
        ).rows
        table = FrequencyTable.from_counts(
            _count_ids(tokenized, encoder.id_type, encoder.vocabulary_size)
        )
        frequencies = pa.table(
            {
                "id": np.arange(encoder.vocabulary_size),
                "frequency": np.int64(table.frequencies),
            }
        )
        spark.createDataFrame(frequencies).coalesce(1).write.parquet(
            f"{path}/frequencies"
        )
        encode_fn = partial(
            _encode_blocks,
            table=spark.sparkContext.broadcast(table),
            id_type=encoder.id_type,
            block_tokens=block_tokens,
            schema=to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA)),
        )
        blocks = tokenized.select("doc_id", "offset", "length", "ids").mapInArrow(
            encode_fn, _BLOCK_SCHEMA
        )
        blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens`, and `ids` as little-endian 32-bit integers.

    `between` selects an inclusive range of doc ids; other blocks are skipped, and decoding begins at the nearest
    checkpoint. A checksum mismatch in a block fails the job.
    """
    prepare_workers(spark)
    frequencies = (
        spark.read.schema(_FREQUENCY_SCHEMA)
        .parquet(f"{path}/frequencies")
        .toArrow()
        .sort_by("id")
    )
    table = spark.sparkContext.broadcast(
        FrequencyTable(frequencies["frequency"].to_numpy())
    )
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if between is not None:
        blocks = blocks.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    return blocks.mapInArrow(
        partial(_decode_documents, table=table, between=between), _DOCUMENT_SCHEMA
    )


def _count_ids(
    tokenized: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. Each task pre-aggregates to one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
            counts += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    table: Broadcast,
    id_type: np.dtype,
    block_tokens: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for block_rows in _group_consecutive_docs(
        (row for batch in batches for row in batch.to_pylist()), block_tokens
    ):
        doc_ids = [row["doc_id"] for row in block_rows]
        block = {
            "start": block_rows[0]["offset"],
            "first_doc_id": doc_ids[0],
            "last_doc_id": max(
                (doc_id for doc_id in doc_ids if doc_id is not None), default=None
            ),
            "doc_ids": doc_ids,
            "lengths": [row["length"] for row in block_rows],
            "coded": encode_block(
                np.frombuffer(b"".join(row["ids"] for row in block_rows), id_type),
                table.value,
            ),
        }
        yield pa.RecordBatch.from_pylist([block], schema)


def _group_consecutive_docs(
    rows: Iterator[dict], block_tokens: int
) -> Iterator[list[dict]]:
    """Group documents into blocks, starting a new one at `block_tokens` or where a task's offsets are not contiguous."""
    block_rows = []
    for row in rows:
        if (
            block_rows
            and not row["offset"]
            == block_rows[-1]["offset"] + block_rows[-1]["length"]
            < block_rows[0]["offset"] + block_tokens
        ):
            yield block_rows
            block_rows = []
        block_rows.append(row)
    if block_rows:
        yield block_rows


def _decode_documents(
    batches: Iterator[pa.RecordBatch], table: Broadcast, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        lengths = np.array(block["lengths"])
        starts = np.cumsum(lengths) - lengths
        if between is not None:
            in_range = [
                doc_id is not None and between[0] <= doc_id <= between[1]
                for doc_id in block["doc_ids"]
            ]
            doc_ids, starts, lengths = (
                doc_ids.filter(in_range),
                starts[in_range],
                lengths[in_range],
            )
        if len(starts):
            ids = decode_block(
                block["coded"],
                table.value,
                int(starts[0]),
                int(starts[-1] + lengths[-1]),
            )
            packed_ids = [
                token_ids.tobytes()
                for token_ids in np.split(
                    ids.astype("<u4", copy=False), starts[1:] - starts[0]
                )
            ]
            starts += block["start"]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": packed_ids,
                }
            )
