"""Test the jobs on the sample corpus and the pipeline end to end."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    make_edge_case_docs,
    check_passthrough_and_collect,
    generate_text,
    write_corpus_tables,
)
from tests.llm.test_decontamination import BENCHMARK_ITEMS, QUESTION, items
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.llm.test_tokens import encode_with_tiktoken, packed
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    table,
)
from wardline.llm import jobs
from wardline.llm.__main__ import main
from wardline.llm.token_store import TokenStore
from wardline.llm.vocabularies import resolve_vocabulary_path
from wardline.plain_sql import SqlCatalog
from wardline.sources.scratch import stage

# Synthetic toxic terms.
INSULTS = " grumblefool snarkwit grumblefools"


@pytest.fixture(scope="module")
def sample(sample_data):
    docs = pq.read_table(sample_data / "sf0.001" / "documents.parquet").sort_by(
        "doc_id"
    )
    return (
        str(sample_data / "sf0.001"),
        docs["doc_id"].to_pylist(),
        docs["text"].to_pylist(),
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus with one test case per pipeline stage plus edge-case rows, and return its directory."""
    docs = [
        (n, generate_text(n + 5000, 80) + (INSULTS if n % 6 == 0 else ""))
        for n in range(300)
    ]
    docs += [
        (300, f"{generate_text(6000, 30)}\nall rights reserved"),
        (301, f"{generate_text(6001, 30)}\nAll Rights Reserved"),
        (302, replace_random_words(docs[1][1], 1, 0)),
        (303, f"{generate_text(6002, 30)} {QUESTION}"),
        *make_edge_case_docs(),
    ]
    return write_corpus_tables(
        tmp_path_factory.mktemp("planted"),
        documents=create_corpus_df(spark, docs).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        labels=table(
            spark,
            [(n, 1, int(n % 6 == 0)) for n in range(240)],
            "doc_id bigint, quality int, toxic int",
        ),
        benchmark=items(spark, BENCHMARK_ITEMS[:10]),
    )


@pytest.mark.parametrize(
    "job", [jobs.benchmark_overlap, jobs.repeated_lines, jobs.repeated_passages]
)
def test_jobs_match_reference_sql(spark, sample_data, planted, job):
    for sf_dir in (str(sample_data / "sf0.01"), planted):
        assert_matches_sql(
            job(spark, sf_dir),
            create_duckdb_connection(sf_dir),
            SqlCatalog().query(job.__name__),
        )


def test_token_jobs_match_reference_libraries(spark, sample):
    sf_dir, doc_ids, texts = sample
    counts = list(
        map(
            len,
            encode_with_tiktoken(
                resolve_vocabulary_path(jobs.COUNTING_VOCABULARY), texts
            ),
        )
    )
    expected_lengths = [
        (n, len(text.encode()), count, count > 1024)
        for n, text, count in zip(doc_ids, texts, counts)
    ]
    assert_same_rows(jobs.token_lengths(spark, sf_dir).collect(), expected_lengths)

    expected_digests = [
        (
            n,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text, ids in zip(
            doc_ids,
            texts,
            encode_with_tiktoken(
                resolve_vocabulary_path(jobs.ENCODING_VOCABULARY), texts
            ),
        )
    ]
    assert_same_rows(jobs.encoding_digests(spark, sf_dir).collect(), expected_digests)

    sequences = [
        [*ids, 2]
        for ids in encode_with_tiktoken(
            resolve_vocabulary_path(jobs.STORAGE_VOCABULARY), texts
        )
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected_index = [
        (n, offset, len(ids), zlib.crc32(packed(ids)))
        for n, offset, ids in zip(doc_ids, offsets, sequences)
    ]
    assert_same_rows(jobs.stored_tokens(spark, sf_dir).collect(), expected_index)


def test_near_duplicate_groups_match_brute_force(spark, sample):
    sf_dir, doc_ids, texts = sample
    expected = [
        (*row, row[0] == row[1])
        for row in brute_force_near_duplicates(list(zip(doc_ids, texts)))
    ]
    assert_same_rows(jobs.near_duplicate_groups(spark, sf_dir).collect(), expected)


def test_recall_on_sample_embeddings(spark, sample_data):
    embeddings = pq.read_table(sample_data / "sf0.1" / "embeddings.parquet").sort_by(
        "vec_id"
    )
    matrix = np.array(embeddings["embedding"].to_pylist())
    ground_truth = np.argsort(-matrix[::20] @ matrix.T, axis=1)[:, 1:21]
    neighbours = jobs.embedding_neighbours(spark, str(sample_data / "sf0.1")).collect()
    assert (
        len(neighbours) == ground_truth.size
        and np.mean(
            [row.vec_id in ground_truth[row.query_id // 20] for row in neighbours]
        )
        >= 0.9
    )


def test_cli_writes_token_store_and_result(spark, sample, output):
    sf_dir, doc_ids, _ = sample
    main(
        [
            "stored_tokens",
            sf_dir,
            "--output",
            f"{output}/store",
            "--save",
            f"{output}/result",
        ]
    )
    assert spark.read.parquet(f"{output}/result").count() == len(doc_ids)
    assert TokenStore(spark, f"{output}/store").documents().count() == len(doc_ids)


def test_each_stage_changes_only_targeted_documents(spark, planted):
    docs = jobs.read_table(spark, planted, "documents")
    snapshots = [
        dict(
            check_passthrough_and_collect(
                docs.where("doc_id BETWEEN 0 AND 999"), "doc_id", "text"
            )
        )
    ]
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(stage_fn(spark, docs, planted))
        assert (
            docs.dtypes == before.dtypes
            and docs.where("NOT n_chars <=> length(text)").isEmpty()
        )
        snapshots.append(
            dict(
                check_passthrough_and_collect(
                    docs.where("doc_id BETWEEN 0 AND 999"), "doc_id", "text"
                )
            )
        )
    changed_ids = [
        {n for n, _ in before.items() - after.items()}
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert changed_ids == [set(range(0, 300, 6)), {301}, {302}, {303}]
    assert snapshots[-1][301] == generate_text(6001, 30)

    doc_ids, cleaned_texts = zip(*check_passthrough_and_collect(docs, "doc_id", "text"))
    expected = zip(
        doc_ids,
        encode_with_tiktoken(
            resolve_vocabulary_path(jobs.ENCODING_VOCABULARY), cleaned_texts
        ),
    )
    assert_same_rows(
        check_passthrough_and_collect(
            corpus_pipeline.run(spark, planted), "doc_id", "token_ids"
        ),
        expected,
    )


def test_every_stage_handles_empty_input(spark, planted):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert stage_fn(spark, create_corpus_df(spark, []), planted).collect() == []
