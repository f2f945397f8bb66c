from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit, struct, when
from tokenizers import Tokenizer

from ordermill.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from ordermill.llm.token_counts import count_tokens, edit_texts
from ordermill.llm.token_files import read_tokens, write_tokens
from ordermill.llm.token_tree import TokenTree, apply_edits, split_into_leaves
from ordermill.llm.tokenizer import Encoder, default_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    collect_by_doc_id,
    documents,
    id_order,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r.,'1a",
    "  ",
    "s",
    "the",
    "é",
    "漢",
    "😀",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
WORD_TOKENIZER = "word_bpe_49k.json"


def get_tokenizer_path(name=None):
    return (
        str(Path(default_tokenizer_file()).with_name(name))
        if name
        else default_tokenizer_file()
    )


@cache
def encoder(name=None):
    return Encoder(Path(get_tokenizer_path(name)).read_text())


@cache
def library_tokenizer(name=None):
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_reference_token_ids(text, name=None):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def make_edit_struct(start, end, replacement):
    return struct(
        lit(start).cast("long"), lit(end).cast("long"), lit(replacement).cast("string")
    )


@pytest.mark.parametrize("name", [None, WORD_TOKENIZER])
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(), max_size=6))
@example(texts=["", "\n\n", ".", "a", "..", "A\n\n<|endoftext|>"])
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(name, texts):
    packed_ids = (
        encoder(name).encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
    )
    actual = [np.frombuffer(ids, encoder(name).id_type).tolist() for ids in packed_ids]
    assert actual == [get_reference_token_ids(text, name) for text in texts]


@pytest.mark.parametrize("count", [1, 255, 256, 513, 70_001, 600_000])
def test_blocks_round_trip_in_full_and_from_checkpoints(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 50_000
    freq_table = FrequencyTable.from_counts(np.bincount(ids))
    block = encode_block(ids, freq_table)
    assert (decode_block(block, freq_table) == ids).all()
    assert (
        decode_block(block, freq_table, count // 2, count * 9 // 10)
        == ids[count // 2 : count * 9 // 10]
    ).all()


def test_encoded_block_size_is_near_entropy_bound():
    ids = np.random.default_rng(1).zipf(1.2, 1 << 20) % 50_000
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert (
        len(encode_block(ids, FrequencyTable.from_counts(counts)))
        < 1.03 * entropy_bytes
    )


def test_decode_rejects_corrupt_block_and_wrong_frequency_table():
    ids = np.arange(1000) % 7
    freq_table = FrequencyTable.from_counts(np.bincount(ids))
    block = encode_block(ids, freq_table)
    # Deliberately corrupt blocks: truncated, bit-flipped and empty.
    for corrupt_block in (
        block[:-9],
        block[:60] + bytes([block[60] ^ 1]) + block[61:],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, freq_table)
    with pytest.raises(CorruptBlockError):
        decode_block(block, FrequencyTable.from_counts(np.arange(1, 8)))


@pytest.mark.parametrize(
    "rows",
    [
        [(n, generate_text(n, n * 3)) for n in range(200)] + EDGE_CASE_ROWS,
        [(1, None), (2, "")],
        [],
    ],
)
def test_token_files_contain_all_documents_in_id_order(spark, tmp_path, rows):
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, rows, clashing=True), output_dir, end_id=2, block_tokens=5000
    )
    token_rows = sorted(
        read_tokens(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in token_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start + row.n_tokens for row in token_rows] == list(
        accumulate(len(row.ids) // 4 for row in token_rows)
    )
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ) == Counter((doc_id, *get_reference_token_ids(text), 2) for doc_id, text in rows)
    rows_in_range = sorted(
        read_tokens(spark, output_dir, between=(57, 901)).collect(),
        key=lambda row: row.start,
    )
    assert rows_in_range == [
        row for row in token_rows if row.doc_id is not None and 57 <= row.doc_id <= 901
    ]


@given(EDGE_CASE_TEXT, st.integers(1, 9), st.randoms(use_true_random=True))
@settings(deadline=None, max_examples=400)
def test_token_tree_counts_stay_exact_after_repeated_edits(text, leaf_chars, rng):
    leaves = split_into_leaves(text, leaf_chars)
    tree = TokenTree.over(list(map(len, leaves)), encoder().count(leaves))
    for _ in range(5):
        offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(1, 3)))
        spans = zip(offsets[::2], offsets[1::2], strict=True)
        edits = [
            (*span, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))))
            for span in spans
        ]
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, _ = apply_edits(text, tree, edits, encoder().count, leaf_chars)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(expected),
            len(get_reference_token_ids(expected)),
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_persisted_token_trees_update_incrementally(spark, tmp_path, rows):
    count_tokens(documents(spark, rows, clashing=True)).write.parquet(
        str(tmp_path / "counted")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(get_reference_token_ids(text))) for doc_id, text in rows
    )
    edited_df = edit_texts(
        counts_df,
        array(
            make_edit_struct(10**9, 10**9, " The end."), make_edit_struct(3, 9, "😀 x")
        ),
    )
    edited_df = edit_texts(edited_df, array(make_edit_struct(0, 1, None)))
    expected_rows = [
        (doc_id, ((text or "")[:3] + "😀 x" + (text or "")[9:] + " The end.")[1:])
        for doc_id, text in rows
    ]
    assert collect_multiset(edited_df, "doc_id", "text", "n_tokens") == Counter(
        (*row, len(get_reference_token_ids(row[1]))) for row in expected_rows
    )
    assert edited_df.filter("n_reencoded_chars > 300 OR tree != 'extra'").isEmpty()


def test_edit_texts_handles_edge_case_edits_and_rejects_stale_tree(spark):
    counts_df = count_tokens(documents(spark, [(1, "one two three"), (2, None)]))
    edge_case_edits = array(
        make_edit_struct(6, 9, "B"),
        make_edit_struct(None, 2, "?"),
        make_edit_struct(4, 7, "A"),
        lit(None),
        make_edit_struct(-5, -2, "^"),
    )
    rows = collect_by_doc_id(
        edit_texts(counts_df, when(col("doc_id") == 1, edge_case_edits))
    )
    assert (rows[1].text, rows[1].n_tokens) == (
        "^one ABhree",
        len(get_reference_token_ids("^one ABhree")),
    )
    assert (rows[2].text, rows[2].n_tokens) == (None, 0)
    with pytest.raises(PythonException, match="has changed"):
        edit_texts(
            counts_df.withColumn("text", lit("other")), edge_case_edits
        ).collect()


def test_count_tokens_rejects_tokenizer_without_fixed_boundaries(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER))
