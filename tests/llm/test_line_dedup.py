"""Test line deduplication against a brute-force scan of all lines."""

import string

from tests.llm.corpora import (
    create_corpus_df,
    fold_case,
    in_id_order,
    make_edge_case_docs,
    check_passthrough_and_collect,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_same_rows
from wardline.llm.line_dedup import dedup_lines, keep_bitmaps


def brute_force_line_dedup(docs):
    def normalize(line):
        return fold_case(line.strip(string.whitespace))

    first_doc_by_line = {}
    for doc_id, text in sorted(docs, key=lambda doc: in_id_order(doc[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def run_line_dedup(spark, docs):
    return check_passthrough_and_collect(
        dedup_lines(create_corpus_df(spark, docs)),
        "doc_id",
        "n_lines",
        "n_dropped",
        "kept_text",
    )


def test_line_matching_applies_normalization_and_minimum_length(spark):
    first = "Ten chars!\nninechars\nécole primaire\nTen chars!\n🙂🙂🙂🙂🙂🙂🙂🙂🙂"
    second = " \tTEN CHARS!\r\nninechars\nÉcole primaire\n\nécole PRIMAIRE\n Ten chars!\n🙂🙂🙂🙂🙂🙂🙂🙂🙂"
    second_deduped = "ninechars\nÉcole primaire\n\n Ten chars!\n🙂🙂🙂🙂🙂🙂🙂🙂🙂"
    docs = [(1, first), (2, second), (3, "ten chars!")]
    assert_same_rows(
        run_line_dedup(spark, docs),
        [(1, 5, 0, first), (2, 7, 2, second_deduped), (3, 1, 1, "")],
    )


def test_matches_brute_force_on_skewed_lines_and_edge_cases(spark):
    skewed_docs = [
        (
            n,
            f"{generate_text(n, 5)}\nall rights reserved\n{generate_text(n % 700, 4)}\nAll rights reserved",
        )
        for n in range(1500)
    ]
    bitmap_boundary_text = "\n".join(
        "all rights reserved" if n in (0, 63, 64, 255) else f"line {n:09}"
        for n in range(257)
    )
    docs = [*skewed_docs, (2000, bitmap_boundary_text), *make_edge_case_docs()]
    assert_same_rows(run_line_dedup(spark, docs), brute_force_line_dedup(docs))


def test_bitmaps_omit_words_with_all_bits_set(spark):
    trailing_duplicate_text = "\n".join(
        [*(f"line {n:09}" for n in range(129)), "a repeated line"]
    )
    (bitmap,) = keep_bitmaps(
        create_corpus_df(spark, [(1, "a repeated line"), (2, trailing_duplicate_text)])
    ).collect()
    assert (bitmap.doc, bitmap.keep) == (2, {2: ~0b10})


def test_plan_range_partitions_hashes_and_has_no_python_udfs(spark):
    plan = get_executed_plan(
        keep_bitmaps.__wrapped__(create_corpus_df(spark, [(1, "a")]))
    )
    window_subplan = plan.partition("Window")[2]
    assert window_subplan.partition("Exchange ")[2].startswith("rangepartitioning(high")
    assert not any(
        keyword in plan + get_executed_plan(dedup_lines(create_corpus_df(spark, [])))
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []
