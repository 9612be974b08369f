"""Tests for the built-in reports and the pipeline on the sample corpus and on empty tables."""

import html
import os
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adweir.llm import queries, queries_sql
from adweir.llm.__main__ import main
from adweir.llm.token_counts import DEFAULT_TOKENIZER
from adweir.session import run_concurrently
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    collect_by_id,
    replace_words,
    generate_text,
    records,
    create_df,
    with_colliding_columns,
)

TABLES = ("documents", "pages", "benchmark", "labels")


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")


def assert_agrees_with_sql(actual, sql, **tables):
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    expected = connection.sql(sql)
    assert len(actual) == len(expected)
    for expected_row in expected.fetchall():
        assert [
            actual[expected_row[0]][name] for name in expected.columns
        ] == pytest.approx(expected_row, 1e-9)


def test_token_counts(spark, sample_dir, documents):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )

    actual = collect_by_id(queries.token_counts(spark, sample_dir))

    for row in documents.to_pylist():
        num_tokens = len(tokenizer.encode(row["text"], add_special_tokens=False))
        expected = [
            row["doc_id"],
            len(row["text"].encode()),
            num_tokens,
            num_tokens > 512,
        ]
        assert list(actual[row["doc_id"]].values()) == expected


def test_language_model_scores(spark, sample_dir, documents):
    doc_ids = documents["doc_id"].to_pylist()
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in doc_ids],
        }
    )

    actual = collect_by_id(queries.language_model_scores(spark, sample_dir))

    assert_agrees_with_sql(
        actual, queries_sql.UNIGRAM_SCORES, documents=documents, folds=folds
    )
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )


def test_shard_assignment_via_cli(spark, sample_dir, documents, tmp_path):
    main(["--corpus", sample_dir, "--output", f"{tmp_path}/shards", "shard_assignment"])

    actual = collect_by_id(spark.read.parquet(f"{tmp_path}/shards"))
    assert {row["shard"] for row in actual.values()} == set(range(16))
    for document in documents.to_pylist():
        row, text_bytes = actual[document["doc_id"]], document["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 16)


def test_source_mix(spark, sample_dir, documents):
    actual = collect_by_id(queries.source_mix(spark, sample_dir))

    assert_agrees_with_sql(actual, queries_sql.SOURCE_SIZES, documents=documents)
    rows = actual.values()
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)


def test_page_texts(spark, sample_dir):
    actual = collect_by_id(queries.page_texts(spark, sample_dir), "page_id")

    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        expected_text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            expected_text,
            len(expected_text),
        ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text("item", 20)
    clean_rows = [(n, generate_text(n, 100), "en", "ab"[n % 2]) for n in range(39)] + [
        (None, generate_text(39, 100), None, "b")
    ]
    spam = generate_text("spam", 100).replace(" ", "#$%7 q&* ")
    rejected_texts = [
        None,
        "",
        "too short",
        spam,
        replace_words(clean_rows[0][1], [50], 0),
        f"{generate_text(40, 50_000)} {benchmark_text}",
    ]
    rows = (
        clean_rows
        + [clean_rows[2]]
        + [(100 + n, text, "en", None) for n, text in enumerate(rejected_texts)]
    )
    corpus_df = with_colliding_columns(
        create_df(spark, rows, "doc_id long, text string, lang string, source string")
    )
    corpus_df.write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    # Source a would get 4,500 of the 6,000 words but is capped at 2 x 2,000, so b supplies all its 2,000.
    copies = Counter(row["doc_id"] for row in records(result_df))
    assert copies == {
        doc_id: 2 if source == "a" else 1 for doc_id, _, _, source in clean_rows
    }
    assert result_df.columns == [*corpus_df.columns, "shard", "slot"]
    assert_colliding_columns_preserved(records(result_df))


def test_empty_tables_produce_no_rows(spark, sample_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    jobs = [*queries.REPORTS, corpus_pipeline.run]

    results = run_concurrently(
        spark, [lambda job=job: records(job(spark, str(tmp_path))) for job in jobs]
    )

    assert results == [[]] * len(jobs)
