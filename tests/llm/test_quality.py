import random
from collections import Counter

from pyspark.sql.functions import col

from ordermill.llm.corpus import read_corpus
from ordermill.llm.quality import assess_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_text,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NAV_MENU_TEXT = "Home | Shop | Gifts | Contact"


def compute_reference_metrics(doc_id, text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "é#\t", "\n", " ", "<😀>\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments[: rng.randint(3, 9)], k=rng.randint(0, 90))))
        for n in range(300)
    ] + EDGE_CASE_ROWS
    rows.append(
        (999, generate_text("long", 30_000) + "\n" + generate_text("long", 600))
    )
    assert collect_multiset(
        assess_quality(documents(spark, rows)), *BASE_COLUMNS
    ) == Counter(compute_reference_metrics(*row) for row in rows)


def test_line_rules_remove_matching_lines_and_preserve_prose(spark):
    body = generate_text("body", 240)
    noise_lines = [
        NAV_MENU_TEXT,
        "Shop > Signs > Oak",
        "Back to top",
        "© 2020. All Rights Reserved.",
    ]
    noise_lines += ["buy cheap oak signs", "WOW!! NOW!!"]
    text = "\n".join([*noise_lines[:3], body, "", *noise_lines[3:]])
    (row,) = assess_quality(documents(spark, [(1, text)])).collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 1, 2)
    assert row.lost_chars == sum(
        len(word) for line in noise_lines for word in line.split()
    )
    assert row.clean_text == body + "\n" and row.kept


def test_rejects_document_when_too_much_text_is_removed(spark):
    menus = "\n".join(f"{NAV_MENU_TEXT} | Page{n} | Help{n}" for n in range(10))
    rows = collect_by_doc_id(
        assess_quality(
            documents(
                spark,
                [
                    (1, f"{generate_text(1, 40)}\n{menus}"),
                    (2, f"{generate_text(2, 900)}\n{menus}"),
                ],
            )
        )
    )
    assert not rows[1].kept and rows[2].kept
    table_text = " | ".join(generate_text("table", 60).split())
    (row,) = assess_quality(documents(spark, [(3, table_text)])).collect()
    assert not row.base_failed and not row.kept


def test_preserves_prose_containing_boilerplate_phrase(spark):
    text = generate_text("about", 48) + " Their privacy policy says so."
    assert (
        collect_by_doc_id(assess_quality(documents(spark, [(1, text)])))[1].clean_text
        == text
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, f"{NAV_MENU_TEXT}\n{generate_text(1, 100)}")],
        clashing=True,
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        [(None,), (903,), (903,), (904,), (904,), (905,), (-906,), (1,)]
    )
    assert (
        collect_by_doc_id(filtered_df)[1].text == generate_text(1, 100)
        and collect_by_doc_id(filtered_df)[1].outcome == "extra"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assess_quality(documents(spark, [])).collect()
        == filter_by_quality(documents(spark, [])).collect()
        == []
    )


def test_assessment_matches_labels_without_python_udfs_or_shuffles(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assessed_df = assess_quality(read_corpus(spark, data_dir))
    assert "Python" not in get_executed_plan(
        assessed_df
    ) and "Exchange" not in get_executed_plan(assessed_df)
    labeled_df = assessed_df.filter(~col("base_failed")).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(labeled_df, "quality", "kept")
    assert confusion_matrix[1, False] < 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
