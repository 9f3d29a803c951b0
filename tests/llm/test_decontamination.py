"""Test benchmark decontamination against a brute-force comparison of every window at every position."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    replace_random_words,
    normalized_words,
    make_edge_case_docs,
    check_passthrough_and_collect,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows, table
from wardline.errors import ConfigurationError
from wardline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    mark_contamination,
)

QUESTION = generate_text(1, 30, vocabulary=10**6)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION[:120]),
    (3, "Two words"),
    (4, "école"),
    (5, "four short words here"),
    (5, "again " * 12),
    (None, "an item without id"),
    (6, None),
    (7, "?!"),
    *((n, generate_text(n, 14, vocabulary=2)) for n in range(20, 30)),
]


def items(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def brute_force_contamination(docs, benchmark, containment=1.0):
    def is_match(window, words):
        if containment == 1:
            return window == words
        shingle_starts = range(max(len(window) - 2, 1))
        return sum(
            window[pos : pos + 3] == words[pos : pos + 3] for pos in shingle_starts
        ) >= containment * len(shingle_starts)

    tokenized_items = [
        (item_id, words)
        for item_id, text in benchmark
        if (words := normalized_words(text))
    ]
    windows = [
        (item_id, words[pos : pos + 10])
        for item_id, words in tokenized_items
        for pos in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in docs:
        words, hit_positions, matched_ids = normalized_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def run_mark_contamination(spark, docs, benchmark, **options):
    result = mark_contamination(
        create_corpus_df(spark, docs), items(spark, benchmark), **options
    )
    assert get_executed_plan(result).count("on_batches") == 1
    return check_passthrough_and_collect(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 300])
def test_matches_brute_force_with_single_and_multiple_shards(spark, shard_bytes):
    words = QUESTION.split()
    docs = [
        (1, "Intro: " + ", ".join(words[3:13]).upper() + "!"),
        (2, " ".join(words[3:12])),
        (3, " ".join(words[12:])),
        (4, f"{QUESTION} two-WORDS {QUESTION} four short words"),
        (5, "here again " + "again " * 9 + "an item without id"),
        (6, " ".join(reversed(words))),
        *((n, generate_text(n, n % 60, vocabulary=2)) for n in range(100, 160)),
        *make_edge_case_docs(),
    ]
    assert_same_rows(
        run_mark_contamination(spark, docs, BENCHMARK_ITEMS, shard_bytes=shard_bytes),
        brute_force_contamination(docs, BENCHMARK_ITEMS),
    )


def test_partial_containment_finds_edited_passages(spark):
    docs = [
        (n, f"{generate_text(n, 5)} {replace_random_words(QUESTION, n % 9, n)}")
        for n in range(60)
    ]
    expected = list(brute_force_contamination(docs, BENCHMARK_ITEMS, 0.6))
    assert expected != list(brute_force_contamination(docs, BENCHMARK_ITEMS))
    assert_same_rows(
        run_mark_contamination(
            spark, docs, BENCHMARK_ITEMS, rule=OverlapRule(containment=0.6)
        ),
        expected,
    )


def test_reports_hit_spans_and_drops_contaminated_rows(spark):
    docs = create_corpus_df(
        spark, [(1, "say two words, two words; not two"), (2, "two"), (3, None)]
    )
    benchmark = items(spark, BENCHMARK_ITEMS)
    assert dict(
        check_passthrough_and_collect(
            mark_contamination(docs, benchmark), "doc_id", "hit_spans"
        )
    ) == {1: [(1, 5)], 2: [], 3: []}
    assert_same_rows(
        drop_contaminated(docs, benchmark).collect(), docs.where("doc_id > 1").collect()
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs = list(enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(
        run_mark_contamination(spark, docs, []), brute_force_contamination(docs, [])
    )
    assert run_mark_contamination(spark, [], BENCHMARK_ITEMS) == []


def test_rejects_invalid_overlap_rule():
    with pytest.raises(ConfigurationError):
        OverlapRule(window_words=2)
