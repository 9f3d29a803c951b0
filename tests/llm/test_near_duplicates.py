"""Test BagMinHash against exact weighted Jaccard similarity, and clustering against an all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    in_id_order,
    normalized_words,
    make_edge_case_docs,
    check_passthrough_and_collect,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows
from wardline.llm import near_duplicates
from wardline.llm.bag_minhash import Bags, compute_signatures
from wardline.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_classes,
)


def weighted_jaccard(left, right):
    intersection = (
        (left & right).total() if len(left) < len(right) else (right & left).total()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def brute_force_near_duplicates(docs):
    def count_shingles(text):
        words = normalized_words(text)
        return Counter(
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, 1))
            if words
        )

    bags = {text or "": count_shingles(text) for _, text in docs}
    clusters = {text: {text} for text in bags}
    for left, right in combinations(bags, 2):
        if (
            clusters[left] is not clusters[right]
            and weighted_jaccard(bags[left], bags[right]) >= 0.8
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in docs:
        member_ids = [
            other_id
            for other_id, other_text in docs
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min(member_ids, key=in_id_order), len(member_ids)


@pytest.mark.parametrize(
    "one, other",
    [
        ({"a": 1}, {"a": 2}),
        ({"a": 3, "b": 5}, {"a": 7, "b": 4, "c": 1}),
        ({"a": 3000, "b": 1}, {"a": 2500}),
        (
            {f"w{n}": 1 for n in range(300)},
            {f"w{n}": 1 + n % 3 for n in range(100, 350)},
        ),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    one, other, signature_size = Counter(one), Counter(other), 8000
    first, second = compute_signatures(
        Bags.of(pa.array([" ".join(bag.elements()) for bag in (one, other)]), 1),
        signature_size,
    )
    assert np.mean(first == second) == pytest.approx(
        weighted_jaccard(one, other), abs=4 * 0.5 / signature_size**0.5
    )


def test_signature_is_independent_of_other_rows_in_batch():
    texts = ["short", "same " * 300, *(generate_text(n, 400) for n in range(200))]
    batch_signatures = compute_signatures(Bags.of(pa.array(texts), 5), 125)
    for i in range(3):
        assert np.array_equal(
            compute_signatures(Bags.of(pa.array([texts[i]]), 5), 125)[0],
            batch_signatures[i],
        )


@pytest.mark.parametrize("block_shingles", [2**18, 1500])
def test_clusters_match_brute_force_across_block_sizes(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 20)
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    long_text_words = generate_text(3, 400).split()
    docs = [
        *((n, replace_random_words(base_text, 1 + n % 4, n)) for n in range(120)),
        *(
            (n, f"{boilerplate} {generate_text(n, 6 + n % 20)}")
            for n in range(200, 260)
        ),
        *((300 + n, " ".join(long_text_words[8 * n : 8 * n + 100])) for n in range(30)),
        *((n, generate_text(4, 30)) for n in range(400, 500)),
        (500, generate_text(8, 44)),
        (501, generate_text(8, 54)),
        (502, generate_text(9, 43)),
        (503, generate_text(9, 54)),
        (504, "same " * 104),
        (505, "same " * 84),
        (506, "same " * 50),
        (507, "Two words"),
        (508, "two, WORDS"),
        *make_edge_case_docs(),
    ]
    clusters = near_duplicate_classes(
        create_corpus_df(spark, docs), SimilarityRule(block_shingles=block_shingles)
    )
    assert_same_rows(
        clusters.select("doc_id", "class_id", "class_size").collect(),
        brute_force_near_duplicates(docs),
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    docs = [
        (3, text),
        (2, replace_random_words(text, 1, 0)),
        (None, text),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, "own"),
    ]
    deduped = drop_near_duplicates(create_corpus_df(spark, docs))
    assert deduped.columns == create_corpus_df(spark, []).columns
    assert_same_rows(
        check_passthrough_and_collect(deduped, "doc_id", "text"),
        [docs[1], (4, other_text), (5, None), (None, "own")],
    )


def test_joins_avoid_skew_on_large_duplicate_clusters(spark, monkeypatch):
    join_keys = set()
    original_write = DataFrameWriter.parquet

    def record_join_keys_and_write(writer, *args, **kwargs):
        for keys in re.findall(
            r"(?:SortMergeJoin|ShuffledHashJoin) \[(.*?)\]",
            get_executed_plan(writer._df),
        ):
            join_keys.add(tuple(re.findall(r"(\w+)#", keys)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_join_keys_and_write)
    docs = [
        (n, replace_random_words(generate_text(1, 200), n % 2, n)) for n in range(600)
    ]
    assert near_duplicate_classes(create_corpus_df(spark, docs)).groupBy(
        "class_id"
    ).count().collect() == [(0, 600)]
    assert {keys for keys in join_keys if "_lane" not in keys} == {
        ("node",),
        ("doc", "text_hash"),
    }


def test_handles_empty_input(spark):
    assert near_duplicate_classes(create_corpus_df(spark, [])).collect() == []
