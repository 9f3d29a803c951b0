"""Test substring deduplication against a brute-force scan of all windows."""

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    in_id_order,
    make_edge_case_docs,
    check_passthrough_and_collect,
    get_executed_plan,
    generate_text,
    verbatim_words,
)
from tests.support import assert_same_rows
from wardline.llm.substring_dedup import dedup_substrings


def brute_force_substring_dedup(docs, window_size):
    tokenized_docs = [(doc_id, verbatim_words(text)) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: in_id_order(doc[0])):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def assert_matches_brute_force(spark, docs, window_size):
    result = dedup_substrings(create_corpus_df(spark, docs), window_size)
    assert get_executed_plan(result).count("on_batches") == 1
    assert_same_rows(
        check_passthrough_and_collect(
            result, "doc_id", "n_words", "n_removed", "kept_text"
        ),
        brute_force_substring_dedup(docs, window_size),
    )


def test_matches_brute_force_on_boundary_lengths_offsets_and_edge_cases(spark):
    docs = make_edge_case_docs()
    for offset in range(60):
        passage = generate_text(offset + 100, 49 + offset % 2)
        docs.append((offset, f"{generate_text(offset + 200, offset)} {passage} x"))
        docs.append(
            (
                offset + 100,
                f"{generate_text(offset + 300, offset * 7 % 31)}\n"
                + passage.replace(" ", " \t"),
            )
        )
    docs += [
        (
            n,
            f"{generate_text(n, n % 40)} {generate_text(0, 64)} {generate_text(n + 1, 9)}",
        )
        for n in range(4000, 4600)
    ]
    docs += [
        (5000, "same " * 5000),
        (5001, "same " * 50),
        (5002, "same " * 49),
        (5003, "Same " * 50),
    ]
    assert_matches_brute_force(spark, docs, 50)


@pytest.mark.parametrize("size", [1, 7, 12])
def test_matches_brute_force_on_small_vocabulary_with_dense_overlaps(spark, size):
    assert_matches_brute_force(
        spark,
        [
            (n % 190, generate_text(n, n % 90, vocabulary=2 if size > 7 else 4))
            for n in range(200)
        ],
        size,
    )


def test_merges_overlapping_duplicate_spans_from_different_sources(spark):
    words = generate_text(1, 30).split()
    docs = [
        (1, " ".join(words[2:9])),
        (2, " ".join(words[6:12] + words[20:25])),
        (3, " ".join(words)),
    ]
    result = dedup_substrings(create_corpus_df(spark, docs), 5)
    assert dict(check_passthrough_and_collect(result, "doc_id", "removed_spans")) == {
        1: [],
        2: [],
        3: [(2, 12), (20, 25)],
    }


def test_handles_empty_input(spark):
    assert dedup_substrings(create_corpus_df(spark, [])).collect() == []
