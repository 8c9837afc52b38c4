"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stowline.sources.scratch import materialize
from tests.compare import collect_records, rows
from tests.harness import create_df
from tests.llm.corpus import generate_prose, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_prose(100, 3)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_handles_its_cases_and_preserves_clean_documents(spark, folder):
    clean_texts = {doc_id: generate_prose(doc_id, 8) for doc_id in range(30)}
    clean_texts |= {None: generate_prose(30, 8), 31: generate_prose(31, 3000)}
    drops_by_stage = {
        "quality_rules": {
            40: None,
            41: "",
            42: " | ".join(generate_prose(42, 8).split()),
        },
        "near_dedup": {50: clean_texts[1], 51: f"{clean_texts[2]} One more."},
        "decontamination": {
            60: f"{generate_prose(60, 5)} {BENCHMARK_TEXT} {generate_prose(61, 2)}"
        },
    }
    texts = [*clean_texts.items(), (3, clean_texts[3])]
    texts += [case for cases in drops_by_stage.values() for case in cases.items()]
    texts[0] = (0, f"Home | About | Contact\n{clean_texts[0]}")
    data = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], None)
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(create_df(spark, data, DOCUMENT_SCHEMA))

    remaining_ids = {doc_id for doc_id, _ in texts}
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, folder))
        results[name] = collect_records(result)
        if name != "sharding":
            assert result.dtypes == docs.dtypes
        if name in drops_by_stage:
            remaining_ids -= drops_by_stage[name].keys()
            assert {row["doc_id"] for row in results[name]} == remaining_ids
        docs = result

    assert len(results["decontamination"]) == len(clean_texts)
    for row in results["decontamination"]:
        assert (row["text"], row["n_chars"]) == (
            clean_texts[row["doc_id"]],
            len(clean_texts[row["doc_id"]]),
        )
    copy_counts = Counter(row["doc_id"] for row in results["source_mixing"])
    assert {
        copy_counts[doc_id] for doc_id in clean_texts if (doc_id or 0) % 3 != 1
    } == {3}
    assert Counter(row["doc_id"] for row in results["sharding"]) == copy_counts
    shard_sizes = Counter(row["shard"] for row in results["sharding"]).values()
    assert (len(shard_sizes), max(shard_sizes) - min(shard_sizes)) == (40, 1)


def test_empty_corpus_returns_no_rows(spark, folder):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert rows(result) == []
