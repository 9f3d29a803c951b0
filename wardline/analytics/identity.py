"""Patient identity resolution. Without it, readmissions recorded under a different patient ID are missed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from wardline import columns as c
from wardline.operators.graph import connected_components, star_edges
from wardline.operators.joins import lookup_join
from wardline.sources.dataset import Dataset, Source

IDENTIFIER_COLUMNS = ["ssn", "drivers", "passport"]

# Sentinel value for an unknown social security number.
UNKNOWN_SSN = "000-00-0000"


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a person ID to each patient record by transitively linking records that share an identifier."""
    dataset = Dataset.open(spark, source)
    return assign_person_ids(
        dataset.patients(c.PATIENT_ID), link_patients_by_identifiers(dataset)
    )


def extract_patient_identifiers(dataset: Dataset) -> DataFrame:
    """Unpivot identifiers into ``(patient_id, paper, number)`` rows, dropping nulls and the unknown SSN sentinel."""
    patients = dataset.patients(c.PATIENT_ID, *IDENTIFIER_COLUMNS).withColumn(
        "ssn", nullif("ssn", lit(UNKNOWN_SSN))
    )
    return patients.unpivot(
        c.PATIENT_ID, IDENTIFIER_COLUMNS, "paper", "number"
    ).dropna()


def link_patients_by_identifiers(dataset: Dataset) -> DataFrame:
    """Return ``(node, root)`` rows mapping each non-root patient ID to the smallest ID in its connected component."""
    identifiers = extract_patient_identifiers(dataset).withColumnRenamed(
        c.PATIENT_ID, "node"
    )
    return connected_components(star_edges(identifiers, ["paper", "number"]))


def assign_person_ids(records: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``person_id`` and the person's ``record_count``. Records without a root form singleton clusters."""
    cluster_sizes = roots.groupBy("root").agg((count("*") + 1).alias("record_count"))
    members = lookup_join(roots, cluster_sizes, ["root"]).unionByName(
        cluster_sizes.withColumn("node", col("root"))
    )
    return records.join(
        members.withColumnRenamed("node", c.PATIENT_ID), c.PATIENT_ID, "left"
    ).select(
        *records.columns,
        coalesce("root", c.PATIENT_ID).alias("person_id"),
        coalesce("record_count", lit(1)).alias("record_count"),
    )
