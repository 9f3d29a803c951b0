"""De-identify the cohort for external researchers with pseudonymized IDs, generalized quasi-identifiers and k-anonymity."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    year,
)

from wardline import columns as c
from wardline.functions.demographics import age_band, gender_group
from wardline.operators.joins import lookup_join, cross_join_summaries, union_by_name
from wardline.plans.cohort import CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.study import OVERDOSE_STUDY, Study

log = logging.getLogger(__name__)

QUASI_IDENTIFIERS = ["period_start", "age_band", c.GENDER, c.STATE]
OUTCOMES = [c.DEATH_FLAG, c.MED_COUNT, c.OPIOID_FLAG, c.READMIT_90, c.READMIT_30]

# Quasi-identifiers to mask in each successive pass to reach the minimum group size.
MASKING_LEVELS = ((), (c.STATE,), (c.STATE, c.GENDER))
MASK = "*"

# For demo runs only. Anyone who knows the secret and an ID can recompute its token.
DEMO_SECRET = "demo-secret"


def cohort_research_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    secret: str = DEMO_SECRET,
    min_patients: int = 5,
) -> DataFrame:
    """Release the visits whose (period, age band, gender, state) group has at least ``min_patients`` distinct patients.

    The remaining visits are regrouped separately with state masked, then with gender masked too, and are suppressed if
    their group is still too small. ``research_release`` is the table to share. ``research_release_account`` is an
    internal audit table with the counts of released and suppressed visits.
    """
    if secret == DEMO_SECRET:
        log.warning(
            "Ids are coded with the public demonstration secret. Do not hand this release out."
        )

    def pseudonymize(column: str) -> Column:
        return sha2(concat(column, lit(f"|{secret}")), 256)

    stages = CohortStages(
        Dataset.open(spark, source), study, patient_columns=(c.GENDER, c.STATE)
    )
    masking_lookup = _anonymize_quasi_identifiers(
        stage(
            _with_quasi_identifiers(stages.visits)
            .select(*QUASI_IDENTIFIERS, c.PATIENT_ID)
            .distinct()
        ),
        min_patients,
    )
    pseudonymized_visits = _with_quasi_identifiers(stages.featured).select(
        pseudonymize(c.ENCOUNTER_ID).alias("visit_token"),
        pseudonymize(c.PATIENT_ID).alias("patient_token"),
        *QUASI_IDENTIFIERS,
        *OUTCOMES,
    )
    masked_visits = lookup_join(
        stage(pseudonymized_visits), masking_lookup, QUASI_IDENTIFIERS
    ).select("visit_token", "patient_token", "shown.*", *OUTCOMES)

    folder = resolve_output_folder(spark, output)
    # Sort by token so that a row's position in the output files cannot leak its masked quasi-identifiers.
    release = save(masked_visits.orderBy("visit_token"), folder, "research_release")
    counts = cross_join_summaries(
        stages.visits.agg(count("*").alias("visits")),
        release.agg(count("*").alias("released")),
    )
    save(
        counts.withColumn("withheld", col("visits") - col("released")),
        folder,
        "research_release_account",
    )
    return release


def _with_quasi_identifiers(visits: DataFrame) -> DataFrame:
    return visits.withColumns(
        {
            "period_start": year(c.START) - year(c.START) % 5,
            "age_band": age_band(col(c.AGE)),
            c.GENDER: gender_group(col(c.GENDER)),
            c.STATE: coalesce(c.STATE, lit("unknown")),
        }
    )


def _anonymize_quasi_identifiers(
    group_members: DataFrame, min_patients: int
) -> DataFrame:
    """Map each releasable combination of quasi-identifiers to its published values in the ``shown`` struct."""
    level_lookups = []
    for masked_columns in MASKING_LEVELS:
        if level_lookups:
            group_members = stage(
                lookup_join(
                    group_members,
                    level_lookups[-1].select(*QUASI_IDENTIFIERS),
                    QUASI_IDENTIFIERS,
                    "left_anti",
                )
            )
        published_values = struct(
            *(
                lit(MASK).alias(name) if name in masked_columns else col(name)
                for name in QUASI_IDENTIFIERS
            )
        )
        masked_members = group_members.withColumn("shown", published_values)
        group_sizes = masked_members.groupBy("shown").agg(
            count_distinct(c.PATIENT_ID).alias("patients")
        )
        releasable_groups = group_sizes.where(col("patients") >= min_patients)
        level_lookups.append(
            stage(
                masked_members.drop(c.PATIENT_ID)
                .distinct()
                .join(releasable_groups, "shown", "left_semi")
            )
        )
    return union_by_name(level_lookups)
