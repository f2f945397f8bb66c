"""Tests for the built-in corpus queries and the corpus pipeline on the standard dataset."""

import hashlib
import re
import zlib
from collections import Counter
from importlib.resources import files
from itertools import accumulate, pairwise

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm import queries
from ordermill.llm.corpus import read_corpus
from ordermill.llm.tokenizer import default_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_records_equal, collect_dicts


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(tables):
    rows = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def items(tables):
    return pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist()


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def contains_benchmark_item(text, benchmark_items):
    def normalize(raw_text):
        return " ".join(re.findall(r"[^\W_]+", raw_text.lower()))

    return any(map(normalize(text).__contains__, map(normalize, benchmark_items)))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_report, "quality_measures"),
        (queries.shard_manifest, "shard_places"),
        (queries.license_report, "license_mentions"),
    ],
)
def test_query_matches_reference_sql_on_selected_columns(
    spark, tables, query, statement
):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
        result = connection.execute(
            (files("ordermill.llm") / "sql" / f"{statement}.sql").read_text()
        )
        columns = [column[0] for column in result.description]
        expected = [dict(zip(columns, row, strict=True)) for row in result.fetchall()]
    assert_records_equal(collect_dicts(query(spark, tables).select(columns)), expected)


def test_token_file_index_matches_reference_tokenizer(spark, tables, texts, encode):
    token_ids = [np.array([*encode(text), 2], "<u4") for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
        strict=False,
    )
    assert collect_multiset(queries.token_file_index(spark, tables)) == Counter(
        expected
    )


def test_redacted_token_counts_match_masked_text(spark, tables, texts, encode):
    secrets = collect_by_doc_id(queries.secret_report(spark, tables))
    token_counts = collect_by_doc_id(queries.redacted_token_counts(spark, tables))
    assert sum(row.n_assign for row in secrets.values()) > 0
    for doc_id, text in texts.items():
        assert (
            secrets[doc_id].base_sha256
            == hashlib.sha256(secrets[doc_id].spans.encode()).hexdigest()
        )
        characters = list(text)
        for start, end in re.findall(r":(\d+):(\d+)", secrets[doc_id].spans):
            characters[int(start) : int(end)] = "\0" * (int(end) - int(start))
        masked_text = re.sub("\0+", "[SECRET]", "".join(characters))
        assert (
            token_counts[doc_id].n_tokens,
            token_counts[doc_id].n_tokens_edited,
        ) == (len(encode(text)), len(encode(masked_text)))


def test_exact_duplicates_share_a_cluster_and_are_fully_removed(spark, tables, texts):
    clusters = collect_by_doc_id(queries.near_duplicate_report(spark, tables))
    repeats = collect_by_doc_id(queries.repeat_report(spark, tables))
    text_counts = Counter(texts.values())
    assert (
        len({(text, clusters[doc_id].class_id) for doc_id, text in texts.items()})
        == len(text_counts)
        < len(texts)
    )
    for doc_id, text in texts.items():
        row = repeats[doc_id]
        if text_counts[text] > 1 and row.n_bytes >= 200:
            assert (row.n_removed, row.n_spans) == (len(text.encode()), 1)
        assert (row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()) == (
            row.n_removed == 0
        )


def test_contamination_flag_matches_benchmark_item_presence(
    spark, tables, texts, items
):
    expected = Counter(
        (doc_id, contains_benchmark_item(text, items)) for doc_id, text in texts.items()
    )
    assert (
        collect_multiset(queries.leak_report(spark, tables), "doc_id", "contaminated")
        == expected
    )


def test_mix_size_matches_corpus_word_count(spark, tables, texts):
    source_totals = (
        queries.mix_report(spark, tables)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(abs(target - sampled) <= 0.5 for _, target, sampled in source_totals)
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(len(split_words(text)) for text in texts.values())
    )


def test_each_pipeline_stage_transforms_previous_output(spark, tables, items, tmp_path):
    stage_dfs = [read_corpus(spark, tables)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], tables).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, cleaned, deduplicated, decontaminated, mixed, sharded = (
        df.collect() for df in stage_dfs
    )
    for before, after in pairwise([raw, cleaned, deduplicated, decontaminated]):
        assert {row.doc_id for row in after} < {row.doc_id for row in before} and len(
            after
        ) > 0.7 * len(before)
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    assert set(decontaminated) == {
        row for row in deduplicated if not contains_benchmark_item(row.text, items)
    }
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(row[:-2] for row in sharded) == Counter(mixed)
    assert {row.shard for row in sharded} == set(range(40)) and len(
        {row[-2:] for row in sharded}
    ) == len(sharded)


@pytest.mark.parametrize(
    ("rows", "kept"), [(EDGE_CASE_ROWS, [None, 903, 904, 905, -906]), ([], [])]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, kept):
    documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = documents(
        spark, [(1, generate_text("one id", 20))]
    ).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert collect_multiset(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
    ) == Counter((doc_id,) for doc_id in kept)
