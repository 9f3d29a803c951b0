"""Test the toxicity classifier and importance resampling on held-out labels and cases with known results."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat_ws, crc32, length, lit, when

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_docs,
    check_passthrough_and_collect,
    generate_text,
    write_corpus_tables,
)
from tests.support import assert_same_rows, table
from wardline.llm.jobs import quality_selection, read_table, toxicity_scores
from wardline.llm.resampling import importance_ranking, resample
from wardline.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_positive_unlabelled,
    score_toxicity,
    train_toxicity,
)


def ids(spark, values):
    return table(spark, [(value,) for value in values], "doc_id bigint")


def test_prior_correction_recovers_true_probabilities():
    rng, prior = np.random.default_rng(0), 0.3
    positive = rng.normal(2, 1, (20_000, 1))
    unlabelled = rng.normal(2 * (rng.random((60_000, 1)) < prior), 1)
    (weight,), bias = fit_positive_unlabelled(positive, unlabelled, prior)
    assert (weight, bias) == pytest.approx(
        (2, np.log(prior / (1 - prior)) - 2), abs=0.25
    )


def test_clean_class_risk_stays_non_negative():
    positive = np.eye(220)[:20]
    unlabelled = np.eye(220)[20:]
    weights, bias = fit_positive_unlabelled(positive, unlabelled, 0.2)
    clean_class_losses = [
        np.logaddexp(0, features @ weights + bias).mean()
        for features in (unlabelled, positive)
    ]
    assert clean_class_losses[0] - 0.2 * clean_class_losses[1] > -0.02


def test_drops_unlabelled_toxic_docs_and_keeps_edge_cases(spark):
    # The toxic terms are synthetic.
    toxic = [
        (n, f"{generate_text(n, 60)} grumblefool{n % 3} snarkwit grumblefools")
        for n in range(0, 600, 6)
    ]
    toxic.append(
        (
            700,
            f"{generate_text(1, 20_000)} grumblefool snarkwit grumblefools {generate_text(2, 5000)}",
        )
    )
    clean = [
        *((n, generate_text(n, 63)) for n in range(600) if n % 6),
        *make_edge_case_docs(),
    ]
    docs = create_corpus_df(spark, toxic + clean)
    positive_ids = ids(spark, [*range(0, 300, 6), 0, None, 777])
    model = train_toxicity(
        docs,
        positive_ids,
        len(toxic) / (len(toxic) + len(clean)),
        TrainingConfig(max_unlabelled=500),
    )
    assert_same_rows(
        check_passthrough_and_collect(drop_toxic(docs, model, 0.7), "doc_id", "text"),
        clean,
    )
    scores = dict(
        check_passthrough_and_collect(score_toxicity(docs, model), "text", "toxicity")
    )
    assert 0 <= scores[None] == scores[""] < 0.2


def test_score_falls_back_to_prior_without_toxic_examples(spark):
    model = train_toxicity(create_corpus_df(spark, []), ids(spark, []), 0.25)
    assert check_passthrough_and_collect(
        score_toxicity(create_corpus_df(spark, [(1, "any")]), model), "toxicity"
    ) == [(pytest.approx(0.25),)]
    assert score_toxicity(create_corpus_df(spark, []), model).collect() == []


def test_toxicity_on_held_out_documents(spark, sample_data):
    sf_dir = str(sample_data / "sf0.1")
    scored = (
        toxicity_scores(spark, sf_dir)
        .where("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    flagged_rates = dict(scored.groupBy("toxic").avg("predicted").collect())
    assert flagged_rates[1] > 0.85 and flagged_rates[0] < 0.01


def get_flagged_rates(spark, sf_dir, labels):
    scored = toxicity_scores(spark, sf_dir).where("held_out").join(labels, "doc_id")
    return dict(scored.groupBy("toxic").avg("predicted").collect())


@pytest.mark.parametrize("share, exact", [(0.05, True), (1 / 3, True), (1 / 3, False)])
def test_classifier_is_robust_to_duplicates_of_one_toxic_text(
    spark, sample_data, tmp_path, share, exact
):
    docs, labels = (
        read_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    toxic = (
        docs.join(labels.where("toxic = 1"), "doc_id")
        .orderBy(length("text"), "doc_id")
        .collect()
    )
    original = toxic[len(toxic) // 2].text
    start_id = 10**9
    # Generate synthetic duplicates. Near duplicates have their id appended to the text.
    text = lit(original) if exact else concat_ws(" ", lit(original), "id")
    duplicate_ids = spark.range(
        start_id, start_id + round(docs.count() * share / (1 - share))
    )
    duplicates = duplicate_ids.select(col("id").alias("doc_id"), text.alias("text"))
    positive_labels = duplicates.where("doc_id % 5 < 2").select(
        "doc_id", lit(1).alias("toxic")
    )
    sf_dir = write_corpus_tables(
        tmp_path,
        documents=docs.select("doc_id", "text").union(duplicates),
        labels=labels.select("doc_id", "toxic").union(positive_labels),
    )
    flagged_rates = get_flagged_rates(spark, sf_dir, labels)
    assert flagged_rates[1] > 0.85 and flagged_rates[0] < 0.01


def test_learns_large_toxic_vocabulary(spark):
    # 600 synthetic toxic terms in 30 groups that never co-occur. Ten groups are rarer than the rest.
    toxic_phrases = [
        " ".join(f"q{20 * group + n:03d}" for n in range(20)) for group in range(30)
    ]
    toxic = [
        (n, f"{generate_text(n, 60)} {toxic_phrases[n % 50 % 30]}") for n in range(450)
    ]
    clean = [(n, generate_text(n, 80)) for n in range(450, 4500)]
    docs = create_corpus_df(spark, toxic + clean)
    model = train_toxicity(docs, ids(spark, range(450)), 0.1)
    assert_same_rows(
        check_passthrough_and_collect(drop_toxic(docs, model, 0.7), "doc_id", "text"),
        clean,
    )


def test_prior_counts_each_duplicate_cluster_once(spark, tmp_path):
    rows = [(n, generate_text(n % 4 if n < 40 else 0, 60)) for n in range(400)]
    labels = table(
        spark,
        [(n, int(text == generate_text(0, 60))) for n, text in rows],
        "doc_id bigint, toxic int",
    )
    sf_dir = write_corpus_tables(
        tmp_path,
        documents=table(spark, rows, "doc_id bigint, text string"),
        labels=labels,
    )
    assert toxicity_scores(spark, sf_dir).select("score").distinct().collect() == [
        (pytest.approx(0.25),)
    ]


def test_scores_ignore_held_out_labels_and_extra_columns(spark, sample_data, tmp_path):
    sf_dir = str(sample_data / "sf0.01")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").withColumn(
        "toxic", when(held_out, 1).otherwise(col("toxic"))
    )
    minimal_docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    modified_dir = write_corpus_tables(tmp_path, labels=labels, documents=minimal_docs)
    assert_same_rows(
        toxicity_scores(spark, modified_dir).collect(),
        toxicity_scores(spark, sf_dir).collect(),
    )


def test_quality_selection_on_held_out_documents(spark, sample_data, tmp_path):
    docs, labels = (
        read_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    selection = quality_selection(
        spark,
        write_corpus_tables(
            tmp_path, documents=docs, labels=labels.where("doc_id % 3 > 0")
        ),
    )
    held_out = selection.join(labels.where("doc_id % 3 = 0"), "doc_id")
    selection_rates = dict(
        held_out.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.4, selection_rates


def test_early_draws_are_proportional_to_importance_weights(spark):
    docs = create_corpus_df(
        spark, [(n, "good" if n % 2 else "poor") for n in range(30_000)]
    )
    target = create_corpus_df(
        spark, [(n, "good" if n % 4 else "poor") for n in range(40_000)]
    )
    ranking = importance_ranking(docs, target, slot_bits=8)
    sampled_rows = ranking.where("draw <= 1500").collect()
    weights = {row.doc_id % 2: np.exp(row.log_weight) for row in sampled_rows}
    assert weights == pytest.approx({0: 0.5, 1: 1.5}, rel=0.02)
    assert len(sampled_rows) == 1500 and np.mean(
        [row.doc_id % 2 for row in sampled_rows]
    ) == pytest.approx(0.745, abs=0.04)


def test_ranking_is_complete_and_deterministic_on_edge_cases(spark):
    docs = create_corpus_df(spark, make_edge_case_docs())
    target = create_corpus_df(spark, [(1, generate_text(5, 70) * 20), (None, None)])
    ranking = importance_ranking(docs, target).orderBy("draw").collect()
    assert [row.draw for row in ranking] == list(
        range(1, len(make_edge_case_docs()) + 1)
    )
    assert [row.log_weight for row in ranking if row.doc_id in (9000, 9001)] == [0, 0]
    assert (
        importance_ranking(docs.repartition(5), target).orderBy("draw").collect()
        == ranking
    )
    assert sorted(
        check_passthrough_and_collect(resample(docs, target, 2), "doc_id")
    ) == [(-5,), (2**62,)]


def test_ranking_handles_empty_target_or_corpus(spark):
    docs = create_corpus_df(spark, [(1, "some words")])
    empty_df = create_corpus_df(spark, [])
    assert importance_ranking(docs, empty_df).first()[:3] == (1, 0, 1)
    assert importance_ranking(empty_df, docs).collect() == []
