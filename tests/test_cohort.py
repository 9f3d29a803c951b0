"""Boundary tests for the cohort rules, with manually calculated expected values.

Each case is one patient. By default, the birth date is 1990-06-15 and the index overdose encounter runs from
2020-01-10 08:00 to 2020-01-12 10:00. Patient, index encounter and medication rows are all duplicated in the input.
"""

from dataclasses import dataclass, field, replace
from datetime import date, datetime

import pytest

from tests.made_up import encounter, medication, patient, write_delivery
from wardline import OVERDOSE_STUDY, Study, overdose_cohort
from wardline import columns as c
from wardline.plans.stages import first_readmission, publish_views


@dataclass
class CohortCase:
    """A single-patient test case. ``expected`` holds the index encounter's column values, or ``None`` if excluded."""

    expected: dict | None
    person: dict | None = field(default_factory=dict)
    visit: dict = field(default_factory=dict)
    later_starts: tuple[str, ...] = ()
    medications: tuple[tuple, ...] = ()


def expected_medications(count, opioid_flag=0):
    return {c.MED_COUNT: count, c.OPIOID_FLAG: opioid_flag}


def expected_readmissions(within_90, within_30):
    return {c.READMIT_90: within_90, c.READMIT_30: within_30}


STOP_BEFORE_START = {"stop": "2020-01-10 07:00:00"}

CASES = {
    "a second too early": CohortCase(
        None, {"born": "1975-01-01"}, {"start": "1999-07-15 23:59:59"}
    ),
    "first moment of the study": CohortCase(
        {c.AGE: 24}, {"born": "1975-01-01"}, {"start": "1999-07-16 00:00:00"}
    ),
    "reason in lower case": CohortCase(None, visit={"reason": "drug overdose"}),
    "no reason": CohortCase(None, visit={"reason": "NA"}),
    "eve of 18th birthday": CohortCase(None, {"born": "2002-01-11"}),
    "18th birthday": CohortCase({c.AGE: 18}, {"born": "2002-01-10"}),
    "eve of 36th birthday": CohortCase({c.AGE: 35}, {"born": "1984-01-11"}),
    "36th birthday": CohortCase(None, {"born": "1984-01-10"}),
    "leap birthday on 28 February": CohortCase(
        None, {"born": "2000-02-29"}, {"start": "2018-02-28T12:00Z"}
    ),
    "leap birthday on 1 March": CohortCase(
        {c.AGE: 18}, {"born": "2000-02-29"}, {"start": "2018-03-01T00:00Z"}
    ),
    "not registered": CohortCase(None, None),
    "malformed birth date": CohortCase(None, {"born": "1990"}),
    "died the day before": CohortCase({c.DEATH_FLAG: 0}, {"died": "2020-01-09"}),
    "died on the first day": CohortCase({c.DEATH_FLAG: 1}, {"died": "2020-01-10"}),
    "died on the last day": CohortCase({c.DEATH_FLAG: 1}, {"died": "2020-01-12"}),
    "died the day after": CohortCase({c.DEATH_FLAG: 0}, {"died": "2020-01-13"}),
    "started the day before": CohortCase(
        expected_medications(1), medications=(("2020-01-09",),)
    ),
    "started on the day": CohortCase(
        expected_medications(0), medications=(("2020-01-10",),)
    ),
    "stopped on the day": CohortCase(
        expected_medications(1), medications=(("2019-01-01", "2020-01-10"),)
    ),
    "stopped the day before": CohortCase(
        expected_medications(0), medications=(("2019-01-01", "2020-01-09"),)
    ),
    "stopped before it started": CohortCase(
        expected_medications(0), medications=(("2020-02-01", "2019-12-01"),)
    ),
    "one code, two starts": CohortCase(
        expected_medications(2), medications=(("2019-01-01",), ("2019-02-01",))
    ),
    "one start, two stops": CohortCase(
        expected_medications(1),
        medications=(("2019-01-01",), ("2019-01-01", "2019-02-01")),
    ),
    "opioid without a code": CohortCase(
        expected_medications(0, 1),
        medications=(("2019-01-01", "NA", "NA", "FENTANYL patch"),),
    ),
    "plain oxycodone": CohortCase(
        expected_medications(1, 0),
        medications=(("2019-01-01", "NA", "1", "oxycodone 5 mg"),),
    ),
    "ended opioid under a running code": CohortCase(
        expected_medications(1, 0),
        medications=(("2019-01-01",), ("2019-01-01", "2019-02-01", "007", "fentanyl")),
    ),
    "back at the stop": CohortCase(
        expected_readmissions(0, 0), later_starts=("2020-01-12 10:00:00",)
    ),
    "back a second after the stop": CohortCase(
        expected_readmissions(1, 1), later_starts=("2020-01-12 10:00:01",)
    ),
    "back 30 days after the start": CohortCase(
        expected_readmissions(1, 1), later_starts=("2020-02-09 08:00:00",)
    ),
    "back just over 30 days after the start": CohortCase(
        expected_readmissions(1, 0), later_starts=("2020-02-09 08:00:01",)
    ),
    "back 90 days after the stop": CohortCase(
        expected_readmissions(1, 0), later_starts=("2020-04-11 10:00:00",)
    ),
    "back just over 90 days after the stop": CohortCase(
        expected_readmissions(0, 0), later_starts=("2020-04-11 10:00:01",)
    ),
    "overlapping visit is skipped": CohortCase(
        {c.READMITTED_AT: datetime(2020, 1, 20)},
        later_starts=("2020-01-11T00:00Z", "2020-01-20T00:00Z"),
    ),
    "back at 36": CohortCase(
        expected_readmissions(1, 1),
        {"born": "1984-01-15"},
        later_starts=("2020-01-20T00:00Z",),
    ),
    "two back at once": CohortCase(
        expected_readmissions(1, 1),
        later_starts=("2020-01-20T00:00Z", "2020-01-20 00:00:00"),
    ),
    "no stop": CohortCase(
        {c.DEATH_FLAG: 0, **expected_readmissions(0, 0)},
        {"died": "2020-01-10"},
        {"stop": "NA"},
        ("2020-01-20T00:00Z",),
    ),
    "backwards": CohortCase(
        {c.READMITTED_AT: datetime(2020, 1, 10, 8)}, visit=STOP_BEFORE_START
    ),
    "backwards with a twin": CohortCase(
        expected_readmissions(1, 1),
        visit=STOP_BEFORE_START,
        later_starts=("2020-01-10T08:00Z",),
    ),
    "backwards and back later": CohortCase(
        expected_readmissions(1, 1),
        visit=STOP_BEFORE_START,
        later_starts=("2020-03-01T00:00Z",),
    ),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    patients, encounters, medications = [], [], []
    for name, case in CASES.items():
        patients += [] if case.person is None else [patient(name, **case.person)] * 2
        encounters += [encounter(name, name, **case.visit)] * 2
        encounters += [
            encounter(f"{name} +{n}", name, start, "NA")
            for n, start in enumerate(case.later_starts)
        ]
        medications += [medication(name, *values) for values in case.medications] * 2
    tables = {
        "raw_patients": patients,
        "raw_encounters": encounters,
        "raw_medications": medications,
    }
    return write_delivery(tmp_path_factory.mktemp("cases"), **tables)


def collect_rows_by_case(spark, root, study=OVERDOSE_STUDY):
    rows = overdose_cohort(spark, root, study).collect()
    assert len({row.encounter_id for row in rows}) == len(rows)
    return {row.encounter_id: row for row in rows}


@pytest.fixture(scope="module")
def cohort(spark, cases):
    return collect_rows_by_case(spark, cases)


@pytest.mark.parametrize("name", CASES)
def test_cohort_boundary_cases(cohort, name):
    expected = CASES[name].expected
    if expected is None:
        assert name not in cohort
    else:
        assert {column: cohort[name][column] for column in expected} == expected


def test_readmission_above_max_age_is_not_an_index_encounter(cohort):
    assert "back at 36 +0" not in cohort


def test_first_readmission_breaks_ties_by_lowest_id(spark, cases):
    row = (
        first_readmission(spark, cases)
        .where("first_encounter_id = 'two back at once'")
        .first()
    )
    assert (row.first_readmission_id, row.candidate_count) == ("two back at once +0", 2)


def test_alternative_readmission_and_medication_rules(spark, cases):
    study = replace(
        OVERDOSE_STUDY,
        short_anchor="stop",
        exclude_self=True,
        medications_by_timestamp=True,
    )
    rows = collect_rows_by_case(spark, cases, study)
    assert rows["back just over 30 days after the start"][c.READMIT_30] == 1
    assert rows["backwards"][c.READMITTED_AT] is None
    assert rows["backwards with a twin"][c.READMITTED_AT] == datetime(2020, 1, 10, 8)
    assert rows["backwards and back later"][c.READMITTED_AT] == datetime(2020, 3, 1)
    assert (
        rows["started on the day"][c.MED_COUNT],
        rows["stopped on the day"][c.MED_COUNT],
    ) == (1, 0)


def test_study_period_ages_keywords_and_windows_are_configurable(spark, cases):
    study = Study(
        earliest_start=date(1999, 7, 15),
        min_age=17,
        max_age=36,
        keywords=("OXYcodone",),
        long_days=91,
        short_days=31,
    )
    rows = collect_rows_by_case(spark, cases, study)
    assert {"a second too early", "eve of 18th birthday", "36th birthday"} <= set(rows)
    assert (
        rows["plain oxycodone"][c.OPIOID_FLAG],
        rows["opioid without a code"][c.OPIOID_FLAG],
    ) == (1, 0)
    assert rows["back just over 90 days after the stop"][c.READMIT_90] == 1
    assert rows["back just over 30 days after the start"][c.READMIT_30] == 1


def test_publish_views_creates_and_replaces_queryable_views(spark, cases):
    publish_views(spark, cases, prefix="trial_")
    assert (
        spark.sql("SELECT sum(death_at_visit_ind) FROM trial_overdose_cohort").first()[
            0
        ]
        == 2
    )
    publish_views(spark, cases, Study(reason="drug overdose"), prefix="trial_")
    assert spark.sql("SELECT encounter_id FROM trial_cohort").collect() == [
        ("reason in lower case",)
    ]


@pytest.mark.parametrize(
    "settings", [{"short_anchor": "end"}, {"keywords": "fentanyl"}]
)
def test_study_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Study(**settings)
