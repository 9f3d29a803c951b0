"""Segmentation of cohort patients for outreach planning."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, log1p

from wardline import columns as c
from wardline.models.scaling import ScalingStats
from wardline.parallel import map_in_parallel
from wardline.plans.cohort import CohortStages, with_medications
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.sources.outputs import resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.study import OVERDOSE_STUDY, Study

CLUSTERING_FEATURES = ["first_age", "log_visits", "log_medications", "opioid_share"]


def overdose_patient_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    segments: int = 5,
    attempts: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster the cohort's patients by age, repeat visits, medication load and opioid exposure with k-means.

    k-means only finds a local optimum, so it is run ``attempts`` times and the lowest-cost model is kept. The
    ``segment_scaling`` and ``segment_centres`` tables are sufficient to assign a new patient to a segment.
    """
    stages = CohortStages(Dataset.open(spark, source), study)
    patients_df = stage(
        with_medications(stages.visits, stages.medications, study)
        .groupBy(c.PATIENT_ID)
        .agg(
            F.min(c.AGE).alias("first_age"),
            count("*").alias("visits"),
            avg(c.MED_COUNT).alias("mean_current_meds"),
            avg(c.OPIOID_FLAG).alias("opioid_share"),
        )
    )
    if patients_df.isEmpty():
        return patients_df.withColumn("segment", lit(0))

    features_df = patients_df.withColumns(
        {"log_visits": log("visits"), "log_medications": log1p("mean_current_meds")}
    )
    scaling = ScalingStats.of(features_df, CLUSTERING_FEATURES)
    feature_vector = array_to_vector(array(*scaling.columns().values()))
    # Many patients have identical features, so deduplicate them into a small weighted table for k-means to iterate on.
    weighted_df = stage(features_df.groupBy(*CLUSTERING_FEATURES).count()).withColumn(
        "features", feature_vector
    )

    def fit_kmeans(attempt: int) -> KMeansModel:
        # MLlib's block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=segments,
            seed=seed + attempt,
            maxIter=50,
            tol=1e-2,
            solver="row",
            weightCol="count",
        )
        return kmeans.setPredictionCol("segment").fit(weighted_df)

    model = min(
        map_in_parallel(spark, fit_kmeans, range(attempts)),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = [
        (segment, *centroid.tolist())
        for segment, centroid in enumerate(model.clusterCenters())
    ]
    centroid_schema = ", ".join(
        ["segment int", *(f"{name} double" for name in CLUSTERING_FEATURES)]
    )
    output_folder = resolve_output_folder(spark, output)
    save(
        inline_table(spark, scaling.moments, ScalingStats.SCHEMA),
        output_folder,
        "segment_scaling",
    )
    save(
        inline_table(spark, centroids, centroid_schema),
        output_folder,
        "segment_centres",
    )
    return model.transform(features_df.withColumn("features", feature_vector)).select(
        *patients_df.columns, "segment"
    )
