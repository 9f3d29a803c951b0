"""Cost aggregation for cohort visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from wardline import columns as c
from wardline.functions.logic import sum_or_zero
from wardline.functions.parsing import MONEY
from wardline.operators.joins import lookup_join, union_by_name
from wardline.plans.cohort import CohortStages
from wardline.sources.dataset import Dataset, Source
from wardline.sources.dictionary import MEDICATIONS, PROCEDURES, STANDARD_DICTIONARY
from wardline.sources.typed import parse_raw_table
from wardline.study import OVERDOSE_STUDY, Study


def cohort_visit_costs(
    spark: SparkSession, source: Source, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Sum encounter, procedure and medication costs per cohort visit as exact decimals, and count unpriced rows.

    The three charge types are unioned before aggregation to avoid double counting from join fan-out.
    """
    dataset = Dataset.open(spark, source)
    visits = CohortStages(dataset, study, encounter_columns=("base_cost",)).visits
    charges = {
        "encounter_cost": visits.select(*c.VISIT_KEY, col("base_cost").alias("amount")),
        "procedure_cost": _get_visit_charges(dataset, PROCEDURES, "base_cost", visits),
        "medication_cost": _get_visit_charges(
            dataset, MEDICATIONS, "totalcost", visits
        ),
    }
    amount = col("amount")
    return (
        union_by_name(df.withColumn("kind", lit(kind)) for kind, df in charges.items())
        .groupBy(*c.VISIT_KEY)
        .agg(
            *(
                sum_or_zero(when(col("kind") == kind, amount)).cast(MONEY).alias(kind)
                for kind in charges
            ),
            sum_or_zero(amount).cast(MONEY).alias("total_cost"),
            count_if(amount.isNull()).alias("unpriced_rows"),
        )
    )


def _get_visit_charges(
    dataset: Dataset, table: str, amount_column: str, visits: DataFrame
) -> DataFrame:
    """Return charges that match a visit on patient and encounter ID, deduplicated on all source columns."""
    detail_columns = [
        field.name
        for field in STANDARD_DICTIONARY[table]
        if field.name not in ("patient", "encounter")
    ]
    charges = parse_raw_table(
        dataset.table(table), table, [*c.VISIT_KEY, *detail_columns]
    )
    visit_charges = lookup_join(
        charges, visits.select(*c.VISIT_KEY), c.VISIT_KEY, "left_semi"
    )
    return visit_charges.distinct().select(
        *c.VISIT_KEY, col(amount_column).alias("amount")
    )
