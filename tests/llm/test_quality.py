"""Tests for line-level cleaning rules, quality metrics and document filtering."""

import random
from collections import Counter

from stowline.llm.quality import (
    RESULT_COLUMNS,
    QualityRules,
    clean_lines,
    clean_and_filter_documents,
)
from stowline.llm.queries import document_quality
from tests.compare import collect_records, rows
from tests.harness import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    documents,
    generate_prose,
    has_python_step,
    read_corpus_table,
    with_clashing_columns,
    write_documents,
)

# Synthetic web page lines mapped to the rule each violates, if any.
LINES = {
    "Home | Shop | Blog | Contact.": "navigation",
    "» Back to top!": "navigation",
    "cheap### pills$$$ now%%% here.": "symbols",
    "BUY!! THIS!! NOW!!": "repeated_marks",
    "tags cats dogs example.com": "no_sentence",
    "This site uses cookies.": "boilerplate",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    'She said: "it costs $5, or 3% more."': None,
    "A whole sentence. And then a stray word": None,
    "Really?! I had no idea at all.\r": None,
    "今日は晴れです。明日は雨": None,
    f"{generate_prose(1, 4)} The privacy policy was the subject of the trial.": None,
    " \t": None,
}


def test_each_rule_removes_only_the_violating_line(spark):
    before = generate_prose(2, 8)
    after = generate_prose(3, 8)
    cleaned = collect_by_id(
        clean_lines(documents(spark, [f"{before}\n{line}\n{after}" for line in LINES]))
    )

    for doc_id, (line, rule) in enumerate(LINES.items()):
        expected_lines = [before, after] if rule else [before, line, after]
        assert cleaned[doc_id]["broken_rules"] == ([rule] if rule else []), line
        assert cleaned[doc_id]["clean_text"] == "\n".join(expected_lines)
        assert cleaned[doc_id]["kept"]


def test_deduplicates_long_lines_but_not_short_or_blank_lines(spark):
    repeated_line = generate_prose(1, 1)
    unique_line = generate_prose(2, 9)
    text = "\n".join(
        [repeated_line, "", "Yes.", unique_line, "", "Yes.", repeated_line]
    )
    (cleaned,) = collect_records(clean_lines(documents(spark, [text])))
    assert cleaned["clean_text"] == "\n".join(
        [repeated_line, "", "Yes.", unique_line, "", "Yes."]
    )
    assert (cleaned["broken_rules"], cleaned["n_dup_lines"]) == (["repeated_line"], 2)


def test_rejects_document_exceeding_max_lost_share(spark):
    menu = " | ".join(generate_prose(1, 4).split())
    docs = documents(spark, [f"{generate_prose(2, 6)}\n{menu}"])
    (cleaned,) = collect_records(clean_lines(docs))
    assert 0.3 < cleaned["lost_share"] < 0.6
    assert (cleaned["base_failed"], cleaned["kept"]) == (False, False)
    assert rows(clean_and_filter_documents(docs, QualityRules(max_lost_share=0.6))) == [
        (0, generate_prose(2, 6))
    ]


def test_metrics_match_reference_sql_on_edge_case_repetitive_and_long_texts(
    spark, tmp_path
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aAb#  \n", k=length)) for length in range(0, 600, 7)
    ]
    long_texts = [
        generate_prose(1, 20_000),
        "again and\n" * 50_000,
        "x" * 500_000,
        "a a a a",
    ]
    data_dir = write_documents(tmp_path, [*EDGE_CASE_TEXTS, *random_texts, *long_texts])
    assert_matches_sql(document_quality(spark, data_dir), data_dir, "quality_measures")


def test_sample_matches_reference_sql_and_labels(spark, sample):
    result = document_quality(spark, sample)
    assert_matches_sql(result, sample, "quality_measures")
    assert not has_python_step(result)

    quality_by_id = collect_by_id(result)
    outcomes = Counter(
        (label["quality"], quality_by_id[label["doc_id"]]["kept"])
        for label in read_corpus_table(sample, "labels")
        if not quality_by_id[label["doc_id"]]["base_failed"]
    )
    assert outcomes.keys() == {(0, False), (1, True)}


def test_preserves_null_ids_duplicate_rows_and_clashing_columns(spark):
    valid_text = generate_prose(1, 6)
    docs = create_df(
        spark,
        [(None, valid_text), (1, valid_text), (1, valid_text), (2, None)],
        "doc_id long, text string",
    )
    docs = with_clashing_columns(docs)

    cleaned = clean_lines(docs)
    assert set(cleaned.columns) == {*docs.columns, *RESULT_COLUMNS}
    assert rows(cleaned.select("doc_id", "kept", "n_words", "words")) == [
        (1, True, 60, "words"),
        (1, True, 60, "words"),
        (2, False, 0, "words"),
        (None, True, 60, "words"),
    ]
    assert clean_and_filter_documents(docs).columns == docs.columns
    assert rows(clean_and_filter_documents(docs)) == rows(
        docs.filter("text is not null")
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(clean_lines(documents(spark, []))) == []
