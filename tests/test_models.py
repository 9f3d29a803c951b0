"""Test models against brute-force implementations, known effect sizes and held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.made_up import encounter, medication, patient
from tests.support import assert_same_rows, create_duckdb_connection, table
from wardline import Dataset
from wardline.analytics.identity import IDENTIFIER_COLUMNS
from wardline.errors import ConvergenceError
from wardline.models.bootstrap import readmission_rate_bootstrap
from wardline.models.classifiers import (
    build_discharge_features,
    readmission_risk_model,
    unlabelled_overdose_scores,
)
from wardline.models.effects import (
    logistic_loss,
    opioid_propensity_weights,
    readmission_odds_ratios,
)
from wardline.models.evaluation import evaluate_scores
from wardline.models.hazard import build_follow_up_intervals, recurrent_overdose_hazard
from wardline.models.linkage import (
    MATCH_RULES,
    MatchStratum,
    MatchCounts,
    estimate_precision,
    fuzzy_patient_linkage,
)
from wardline.models.newton import minimize
from wardline.models.segments import overdose_patient_segments
from wardline.plain_sql import SqlCatalog
from wardline.plans.cohort import CohortStages


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.1")


def run_reference_query(root, name):
    return create_duckdb_connection(root).sql(SqlCatalog().query(name)).df()


def area_under_roc(labels, scores):
    positives = np.asarray(scores)[labels == 1]
    negatives = np.sort(np.asarray(scores)[labels == 0])
    below, at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (below + at_or_below).sum() / (2 * len(positives) * len(negatives))


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_evaluate_scores_counts_ties_as_half(spark):
    scores_df = table(
        spark, [(1, 0.8), (1, 0.5), (0, 0.5), (0, 0.2)], "label int, p double"
    )
    expected = [("p", 4, 3.5 / 4, float(-np.log([0.8, 0.5, 0.5, 0.8]).mean()))]
    assert_same_rows(evaluate_scores(scores_df, "label", ["p"]).collect(), expected)


def test_bootstrap_matches_cluster_robust_standard_error(spark, sample):
    visits = run_reference_query(sample, "cohort_visits")
    rates = readmission_rate_bootstrap(spark, sample).collect()
    assert len(rates) == 2
    for row in rates:
        group = visits[visits.opioid == row.current_opioid_ind]
        rate = group.back_90.mean()
        residuals = (group.back_90 - rate).groupby(group.patient_id).sum()
        std_error = np.sqrt((residuals**2).sum()) / len(group)
        assert (row.patients, row.visits, row.readmit_90_rate) == (
            len(residuals),
            len(group),
            pytest.approx(rate),
        )
        assert row.std_error == pytest.approx(std_error, rel=0.25)
        assert 0.5 * std_error <= rate - row.ci_low <= 4 * std_error
        assert 0.5 * std_error <= row.ci_high - rate <= 4 * std_error


def test_bootstrap_is_deterministic_per_seed(spark, messy):
    first, rerun, other = (
        sorted(readmission_rate_bootstrap(spark, messy, seed=seed).collect())
        for seed in (1, 1, 2)
    )
    assert first == rerun != other


def test_odds_ratios_match_row_level_logistic_regression(spark, sample):
    visits = run_reference_query(sample, "first_visits")
    x = np.column_stack(
        [
            np.ones(len(visits)),
            visits.age - 18,
            visits.meds,
            visits.opioid,
            visits.gender == "M",
        ]
    )
    x, beta = x.astype(float), np.zeros(5)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (p * (1 - p))[:, None])
        beta += np.linalg.solve(information, x.T @ (visits.back_90.to_numpy(float) - p))
    margin = 1.96 * np.sqrt(np.diag(np.linalg.inv(information)))
    estimates = np.exp([beta, beta - margin, beta + margin]).T.tolist()
    terms = ["intercept", "age", "current_meds", "opioid", "male"]
    expected = [
        (term, len(visits), *estimate) for term, estimate in zip(terms, estimates)
    ]
    assert_same_rows(readmission_odds_ratios(spark, sample).collect(), expected)


@pytest.mark.parametrize(
    "genders",
    [pytest.param("F", id="no men"), pytest.param("FM", id="all men readmitted")],
)
def test_odds_ratios_are_null_without_a_finite_mle(spark, deliver, genders):
    rng = random.Random(3)
    patients = [
        patient(f"p{n}", f"{rng.randint(1986, 2000)}-06-15", gender=rng.choice(genders))
        for n in range(80)
    ]
    readmitted_ids = [
        row["id"] for row in patients if row["gender"] == "M" or rng.random() < 0.5
    ]
    root = deliver(
        raw_patients=patients,
        raw_encounters=[
            *(encounter(row["id"], row["id"]) for row in patients),
            *(
                encounter(f"{pid} again", pid, "2020-02-01T00:00Z", "NA")
                for pid in readmitted_ids
            ),
        ],
        raw_medications=[
            medication(
                f"p{rng.randrange(80)}",
                "2019-01-01",
                code=str(n),
                description=rng.choice(["fentanyl", "x"]),
            )
            for n in range(90)
        ],
    )
    assert [row[1:] for row in readmission_odds_ratios(spark, root).collect()] == [
        (80, None, None, None)
    ] * 5


def fit_logistic_model(spark, rows, loss=logistic_loss):
    return minimize(
        table(
            spark,
            [(1, *row) for row in rows],
            "a int, x int, ones double, zeros double",
        ),
        "ax",
        loss,
    )


def test_fit_converges_on_nearly_separated_data(spark):
    """Each Newton step adds about 1 to the log odds, so convergence takes roughly 50 iterations."""
    fit = fit_logistic_model(spark, [(-1, 1.0, 1e21), (1, 1e21, 1.0)])
    assert fit.coefficients == pytest.approx([0, np.log(1e21)], abs=1e-6)


@pytest.mark.parametrize(
    "middle", [[], [(3, 40.0, 70.0)]], ids=["completely", "but for a tie"]
)
def test_fit_returns_none_on_separated_data(spark, middle):
    assert (
        fit_logistic_model(
            spark,
            [(0, 0.0, 9.0), (2, 0.0, 1.0), *middle, (4, 2.0, 0.0), (50, 1.0, 0.0)],
        )
        is None
    )


def test_stalled_fit_raises_convergence_error(spark):
    def loss_with_negated_gradient(log_odds):
        loss = logistic_loss(log_odds)
        return loss._replace(slope=-loss.slope)

    with pytest.raises(ConvergenceError):
        fit_logistic_model(
            spark, [(0, 1.0, 3.0), (1, 3.0, 1.0)], loss_with_negated_gradient
        )


def test_discharge_features_do_not_leak_future_data(spark, deliver):
    visits = [
        encounter("plain", "p"),
        encounter("backwards", "q", "2020-03-01T00:00Z", "2020-01-12T00:00Z"),
    ]
    future = [
        encounter(f"{pid} again", pid, "2020-02-01T00:00Z", encounterclass="emergency")
        for pid in "pq"
    ]
    opioids = [medication(pid, "2020-02-01", description="fentanyl") for pid in "pq"]

    def get_features(**tables):
        dataset = Dataset.open(
            spark, deliver(raw_patients=[patient("p"), patient("q")], **tables)
        )
        return (
            build_discharge_features(dataset)
            .where("encounter_id IN ('plain', 'backwards')")
            .drop("label")
            .collect()
        )

    assert_same_rows(
        get_features(raw_encounters=visits + future, raw_medications=opioids),
        get_features(raw_encounters=visits),
    )


def test_propensity_weights_balance_covariates(spark, sample, output):
    meds = run_reference_query(sample, "taken_at_visit")
    non_opioids = (
        meds[~meds.is_opioid]
        .dropna(subset="code")
        .drop_duplicates(["encounter_id", "code", "since"])
    )
    weights = opioid_propensity_weights(spark, sample, output).toPandas()
    df = run_reference_query(sample, "first_visits").merge(weights, how="outer")
    exposed = df.opioid == 1
    assert (df.opioid == df.current_opioid_ind).all()
    assert np.allclose(
        df.ip_weight, np.where(exposed, 1 / df.propensity, 1 / (1 - df.propensity))
    )
    assert df.ip_weight.groupby(exposed).sum().tolist() == pytest.approx(
        [len(df)] * 2, rel=0.1
    )

    non_opioid_count = df.encounter_id.map(
        non_opioids.encounter_id.value_counts()
    ).fillna(0)
    for covariate in (
        df.age,
        df.began.dt.year,
        (df.gender == "M") * 1,
        non_opioid_count,
    ):
        means = [
            np.average(covariate[group], weights=df.ip_weight[group])
            for group in (exposed, ~exposed)
        ]
        assert abs(means[0] - means[1]) <= 0.1 * covariate.std()
    balance = pd.read_parquet(f"{output}/covariate_balance")
    assert (
        balance.difference_after.abs().max()
        < 0.1
        < balance.difference_before.abs().max()
    )


def test_risk_model_beats_both_baselines_on_temporal_holdout(spark, sample, output):
    scores = readmission_risk_model(spark, sample, output).toPandas()
    df = scores.merge(
        run_reference_query(sample, "cohort_lookback_features"), how="outer"
    ).merge(run_reference_query(sample, "cohort_visits"))
    assert (df.label == df.back_90).all() and df.risk.between(0, 1).all()
    assert ((df.data_split == "train") == (df.began < "2018-01-01")).all()

    train = df[df.data_split == "train"]
    test = df[df.data_split == "test"]
    assert train.risk.mean() == pytest.approx(train.label.mean(), abs=0.05)
    assert area_under_roc(test.label, test.risk) >= area_under_roc(
        test.label, test.prior_overdoses
    )
    assert log_loss(test.label, test.risk) < log_loss(test.label, train.label.mean())
    saved_metrics = pd.read_parquet(f"{output}/readmission_risk_metrics").set_index(
        "scorer"
    )
    assert saved_metrics.area_under_roc["risk"] == pytest.approx(
        area_under_roc(test.label, test.risk)
    )
    assert saved_metrics.log_loss["risk"] == pytest.approx(
        log_loss(test.label, test.risk)
    )


def test_overdose_scores_beat_class_rate_on_temporal_holdout(spark, sample, output):
    encounters = (
        run_reference_query(sample, "clean_encounters")
        .dropna(subset="began")
        .fillna({"encounterclass": "none"})
    )
    df = (
        unlabelled_overdose_scores(spark, sample, output)
        .toPandas()
        .merge(encounters, how="outer", validate="1:1")
    )
    assert len(df) == len(encounters) and df.score.between(0, 1).all()
    assert ((df.data_split == "unlabelled") == df.reason.isna()).all()

    train = df[df.data_split == "train"]
    test = df[df.data_split == "test"]
    class_rate = test.encounterclass.map(
        train.groupby("encounterclass").label.mean()
    ).fillna(0)
    aucs = {
        "score": area_under_roc(test.label, test.score),
        "class_rate": area_under_roc(test.label, class_rate),
    }
    assert aucs["score"] > aucs["class_rate"]
    saved_metrics = pd.read_parquet(f"{output}/overdose_score_metrics").set_index(
        "scorer"
    )
    assert saved_metrics.area_under_roc.to_dict() == pytest.approx(aucs)


@pytest.mark.parametrize(
    ("job", "column", "rows_of"),
    [
        (readmission_risk_model, "risk", "cohort_visits"),
        (unlabelled_overdose_scores, "score", "clean_encounters"),
        (opioid_propensity_weights, "propensity", "first_visits"),
    ],
)
def test_models_score_every_eligible_row_of_messy_data(
    spark, messy, job, column, rows_of
):
    scores = job(spark, messy).toPandas()
    assert sorted(scores.encounter_id) == sorted(
        run_reference_query(messy, rows_of).dropna(subset="began").encounter_id
    )
    assert scores[column].between(0, 1, inclusive="neither").all()


def test_segments_are_compact_and_reproducible_from_saved_artifacts(
    spark, sample, output
):
    df = overdose_patient_segments(spark, sample, output).toPandas()
    expected = run_reference_query(sample, "cohort_visits").groupby(
        "patient_id", as_index=False
    )
    expected = expected.agg(
        a=("age", "min"), n=("age", "size"), m=("meds", "mean"), o=("opioid", "mean")
    )
    assert_same_rows(
        df.drop(columns="segment").values.tolist(), expected.values.tolist()
    )

    features = np.column_stack(
        [
            df.first_age,
            np.log(df.visits),
            np.log1p(df.mean_current_meds),
            df.opioid_share,
        ]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    means = np.array(
        [scaled[df.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((scaled - means[df.segment]) ** 2).sum() <= 0.5 * (scaled**2).sum()

    def predict(centroids):
        return ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert (predict(means) == df.segment).mean() >= 0.95
    assert (
        predict(
            pd.read_parquet(f"{output}/segment_centres").set_index("segment").values
        )
        == df.segment
    ).all()
    assert np.allclose(
        pd.read_parquet(f"{output}/segment_scaling").deviation, features.std(axis=0)
    )


def test_identical_patients_share_a_segment(spark, deliver):
    root = deliver(
        raw_patients=[patient(pid) for pid in "abc"],
        raw_encounters=[encounter(pid, pid) for pid in "abc"],
    )
    assert [
        row.segment for row in overdose_patient_segments(spark, root).collect()
    ] == [0, 0, 0]


def test_follow_up_intervals_match_day_by_day_count(spark, messy):
    end = date(2018, 3, 1)
    connection = create_duckdb_connection(messy)
    opioids = connection.sql(SqlCatalog().query("clean_medications")).filter(
        "is_opioid AND since IS NOT NULL"
    )
    opioids = opioids.select("patient_id, since, until").fetchall()
    visits = connection.sql(SqlCatalog().query("pool_visits"))
    histories = visits.aggregate(
        "patient_id, deathdate, min(age) AS entry_age, list(DISTINCT began::DATE)"
    )
    expected = np.zeros((2, 2, 3))
    for patient_id, death_date, _, overdose_dates in histories.filter(
        "entry_age <= 35"
    ).fetchall():
        for day in pd.date_range(
            min(overdose_dates) + timedelta(days=1), min(death_date or end, end)
        ).date:
            exposed = any(
                pid == patient_id and start < day <= (stop or end)
                for pid, start, stop in opioids
            )
            recent_overdose = any(
                0 < (day - overdose_date).days <= 30 for overdose_date in overdose_dates
            )
            expected[int(exposed), int(recent_overdose)] += (
                1 / 365.25,
                day in overdose_dates,
                day == death_date,
            )

    intervals_df = build_follow_up_intervals(
        CohortStages(Dataset.open(spark, messy), patient_columns=("gender",)), end
    )
    actual = (
        intervals_df.groupBy("opioid", "days_1_to_30")
        .sum("years", "overdose", "death")
        .collect()
    )
    assert np.allclose([row[2:] for row in sorted(actual)], expected.reshape(4, 3))


def test_hazard_model_recovers_a_known_ratio(spark, deliver):
    """Simulate histories where opioid exposure triples the daily overdose hazard and has no effect on mortality."""
    rng = random.Random(5)
    first_day = date(2020, 1, 1)
    patients, encounters, medications = [], [], []
    for pid in map(str, range(1200)):
        start_day, death_day = rng.randrange(700), int(rng.expovariate(1 / 3000)) + 1
        start, stop, death = (
            str(first_day + timedelta(days=day))
            for day in (start_day, start_day + 300, death_day)
        )
        patients.append(
            patient(
                pid, f"{rng.randint(1986, 2000)}-06-15", death, gender=rng.choice("FM")
            )
        )
        medications.append(medication(pid, start, stop, description="fentanyl"))
        for day in range(min(death_day, 1000) + 1):
            if day == 0 or rng.random() < (
                0.003 if start_day < day <= start_day + 300 else 0.001
            ):
                encounters.append(
                    encounter(
                        f"{pid}/{day}", pid, f"{first_day + timedelta(days=day)}T09:00Z"
                    )
                )
    root = deliver(
        raw_patients=patients, raw_encounters=encounters, raw_medications=medications
    )

    rows = recurrent_overdose_hazard(
        spark, root, end_of_data=first_day + timedelta(days=1000)
    ).collect()
    overdose, death = (row for row in rows if row.term == "opioid")
    assert 2.4 < overdose.ci_low < 3 < overdose.ci_high < 3.7
    assert death.ci_low < 1 < death.ci_high


def test_linkage_recovers_matches_when_identifiers_are_masked(spark, sample):
    ground_truth = run_reference_query(sample, "patient_identity_clusters").set_index(
        "patient_id"
    )
    is_held_out = col("id") < "4"
    patients_df = Dataset.open(spark, sample).table("raw_patients")
    patients_df = patients_df.withColumns(
        {name: when(~is_held_out, col(name)) for name in IDENTIFIER_COLUMNS}
    )
    linked = (
        fuzzy_patient_linkage(spark, Dataset.of(raw_patients=patients_df))
        .toPandas()
        .set_index("patient_id")
    )

    def get_held_out_pairs(persons):
        return {
            (a, b)
            for ids in persons.groupby(persons).groups.values()
            for a in ids
            for b in ids
            if a < min(b, "4")
        }

    true_pairs = get_held_out_pairs(ground_truth.person_id)
    predicted_pairs = get_held_out_pairs(linked.person_id)
    assert len(linked) == len(ground_truth) and not get_held_out_pairs(
        linked.paper_person_id
    )
    assert len(true_pairs & predicted_pairs) >= 0.95 * len(true_pairs) > 100


def test_linkage_does_not_merge_twins_or_namesakes(spark, deliver):
    """Identifiers cannot rule out a match, so precision is tested on synthetic patients with known identities."""
    rng = random.Random(9)

    def make_name():
        return "".join(rng.choices("bdfgklmnprstaeiou", k=7)).title()

    def make_person():
        dob = date(1960, 1, 1) + timedelta(days=rng.randrange(15_000))
        return {
            "birthdate": str(dob),
            **{
                field: make_name()
                for field in ("first_name", "last_name", "birthplace", "city")
            },
        }

    people = [make_person() for _ in range(400)]
    twins = [person | {"first_name": f"Z{make_name()}"} for person in people[:100]]
    namesakes = [
        person | {"birthdate": make_person()["birthdate"]} for person in people[100:200]
    ]
    unidentified = [
        {"birthdate": "NA", "first_name": "Unidentified", "last_name": "Person"}
    ] * 200
    records = []
    for index, person in enumerate(people + twins + namesakes + unidentified):
        ssn = f"999-00-{index:04d}" if rng.random() < 0.7 else "000-00-0000"
        nickname = person["first_name"][:4]
        upper_last_name = person["last_name"].upper()
        variants = [
            {},
            {"first_name": nickname},
            {"last_name": upper_last_name, "city": None},
        ]
        for variant_index, overrides in enumerate(
            variants[: rng.randint(1, 3) if person in people else 1]
        ):
            records.append(
                {"id": f"{index}/{variant_index}", "ssn": ssn, **person, **overrides}
            )

    actual = (
        fuzzy_patient_linkage(spark, deliver(raw_patients=records))
        .select("patient_id", "person_id")
        .collect()
    )
    assert_same_rows(
        actual,
        [(record["id"], record["id"].partition("/")[0] + "/0") for record in records],
    )


def test_linkage_tolerates_data_entry_errors_and_ignores_frequent_placeholders(
    spark, deliver
):
    """Register 600 synthetic patients twice, each with at most one kind of discrepancy. A third lack identifiers."""
    rng = random.Random(4)

    def make_name():
        return "".join(rng.choices("bdfgklmnprstaeiou", k=7))

    def add_typo(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )

    mutations = [
        lambda person: {},
        lambda person: {
            "first_name": person["last_name"],
            "last_name": person["first_name"],
        },
        lambda person: {
            field: add_typo(person[field])
            for field in ("last_name", "birthplace", "city")
        },
        lambda person: {
            field: add_typo(person[field])
            for field in ("first_name", "last_name", "birthplace", "city")
        },
        lambda person: {
            "last_name": make_name(),
            "maiden": person["last_name"],
            "city": make_name(),
        },
    ]
    cities, records = [make_name() for _ in range(60)], []
    for index in range(600):
        dob = date(1980, 1, 1) + timedelta(days=rng.randrange(300))
        person = {
            "first_name": make_name(),
            "last_name": make_name(),
            "birthdate": str(dob),
            "birthplace": rng.choice(cities),
        }
        person |= {
            "city": rng.choice(cities),
            "ssn": f"999-00-{index:04d}" if index % 3 else None,
        }
        records += [
            {"id": f"{index}/0", **person},
            {"id": f"{index}/1", **person, **mutations[index % 5](person)},
        ]
    placeholder = {
        "last_name": "Doe",
        "birthdate": "1900-01-01",
        "birthplace": "Unknown",
        "city": "Unknown",
    }
    records += [
        {"id": f"john {n}/0", "first_name": "John", **placeholder} for n in range(240)
    ]
    records += [
        {
            "id": f"jane {n}/0",
            "first_name": "Janet",
            **placeholder,
            "ssn": f"999-11-{n:04d}",
        }
        for n in range(60)
    ]
    records += [
        {
            "id": f"baby {n}/0",
            "first_name": "Baby",
            **placeholder,
            "city": cities[n % 60],
        }
        for n in range(180)
    ]

    actual = (
        fuzzy_patient_linkage(spark, deliver(raw_patients=records))
        .select("patient_id", "person_id")
        .collect()
    )
    assert_same_rows(
        actual,
        [(record["id"], record["id"].partition("/")[0] + "/0") for record in records],
    )


def test_stratum_inherits_precision_only_from_weaker_strata_unless_it_has_own_evidence():
    without_first_name = (0, 1, 1, 1, 1, 1)
    without_city = (3, 1, 1, 1, 1, 0)
    loose = (0, 0, 0, 1, 1, 0)
    evidence = {
        MatchStratum(loose, 0): MatchCounts(100, 95),
        MatchStratum(without_city, 0): MatchCounts(),
        MatchStratum(without_city, 1): MatchCounts(),
        MatchStratum(without_first_name, 0): MatchCounts(20, 0),
        MatchStratum((1, 0, 0, 0, 0, 1), 0): MatchCounts(1, 1),
    }
    reliable_strata = [
        stratum
        for stratum, precision in estimate_precision(evidence).items()
        if precision >= 0.75
    ]
    assert reliable_strata == [MatchStratum(loose, 0), MatchStratum(without_city, 0)]


@pytest.mark.parametrize(("confirmed", "links"), [(600, True), (5, False)])
def test_rule_is_rejected_only_when_identifiers_confirm_almost_no_matches(
    confirmed, links
):
    (precision,) = estimate_precision(
        {MatchStratum(MATCH_RULES[-1], 0): MatchCounts(1000, confirmed)}
    ).values()
    assert (precision >= 0.75) == links
