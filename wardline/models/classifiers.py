"""Readmission and overdose classifiers, evaluated against simple baselines on a temporal train/test split."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exp,
    floor,
    least,
    lit,
    log1p,
    log2,
    lower,
    sort_array,
    trim,
    when,
    zeroifnull,
)

from wardline import columns as c
from wardline.analytics.history import DAYS_PER_YEAR, add_prior_encounter_features
from wardline.functions.dates import age_in_years, start_of_day
from wardline.functions.demographics import male_flag
from wardline.functions.logic import flag, all_not_null
from wardline.models.evaluation import evaluate_scores
from wardline.operators.joins import lookup_join, null_safe_join, union_by_name
from wardline.plans.cohort import (
    VISIT_COLUMNS,
    CohortStages,
    died_during_visit,
    with_medications,
)
from wardline.plans.readmissions import with_readmissions
from wardline.sources.dataset import Dataset, Source
from wardline.sources.inline import inline_table
from wardline.sources.outputs import claim_output_path, resolve_output_folder, save
from wardline.sources.scratch import stage
from wardline.study import OVERDOSE_STUDY, Study

# Visits on or after this date are held out as the test set.
TEST_START_DATE = date(2018, 1, 1)


def readmission_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Score each cohort visit's 90-day readmission risk using features available at discharge.

    The model is saved as ``readmission_risk_model`` and reloaded for scoring. The ``readmission_risk_metrics`` table
    compares it with two baselines: ranking by prior overdoses and predicting the training set's base rate.
    """
    features_df = build_discharge_features(Dataset.open(spark, source), study)
    visits = stage(
        features_df.withColumn("data_split", _train_test_split_column(test_from)).drop(
            c.START
        )
    )
    train_df = _add_pseudo_observations(
        visits.where(col("data_split") == "train").withColumn("weight", lit(1.0))
    ).fillna(0)
    assembler = VectorAssembler(
        inputCols=list(_discharge_feature_columns()), outputCol="features"
    )
    pipeline = Pipeline(stages=[assembler, _build_logistic_regression()])

    folder = resolve_output_folder(spark, output)
    scored_df = _predict_probabilities(
        _save_and_reload_model(
            pipeline.fit(train_df),
            claim_output_path(spark, folder, "readmission_risk_model"),
        ),
        visits,
        "risk",
    )
    training_rate = train_df.agg(
        F.sum(col("label") * col("weight")) / F.sum("weight")
    ).first()[0]
    test_df = scored_df.where(col("data_split") == "test").withColumn(
        "training_rate", lit(training_rate)
    )
    metrics = evaluate_scores(
        test_df,
        "label",
        probabilities=["risk", "training_rate"],
        rankings=["earlier_overdoses"],
    )
    save(metrics, folder, "readmission_risk_metrics")
    return scored_df.select(*c.VISIT_KEY, "data_split", "label", "risk")


def unlabelled_overdose_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    study: Study = OVERDOSE_STUDY,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Score each encounter's overdose probability, to prioritize those without a reason code for chart review.

    Reason columns are excluded from the features, and the cohort is not modified. The ``overdose_score_metrics`` table
    compares the model with a baseline that ranks by the overdose rate of the encounter class.
    """
    label = (col(c.REASON) == study.reason).cast("int")
    encounters = stage(
        _with_categorical_features(Dataset.open(spark, source)).select(
            c.ENCOUNTER_ID,
            when(label.isNull(), "unlabelled")
            .otherwise(_train_test_split_column(test_from))
            .alias("data_split"),
            label.alias("label"),
            c.ENCOUNTER_CLASS,
            "traits",
        )
    )
    # Aggregate encounters with identical features into one weighted row, so each training iteration scans a small table.
    feature_groups = encounters.where(all_not_null("label")).groupBy(
        "data_split", "label", c.ENCOUNTER_CLASS, "traits"
    )
    feature_groups = stage(
        feature_groups.agg(count("*").cast("double").alias("weight"))
    )
    train_df = feature_groups.where(col("data_split") == "train")
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=2**14, binary=True
    )
    pipeline = Pipeline(
        stages=[
            hashing_tf,
            _build_logistic_regression().setStandardization(False).setRegParam(1e-4),
        ]
    )

    folder = resolve_output_folder(spark, output)
    model = pipeline.fit(
        _add_pseudo_observations(train_df).withColumn(
            "traits", coalesce("traits", array())
        )
    )
    class_rates = train_df.groupBy(c.ENCOUNTER_CLASS).agg(
        (F.sum(col("label") * col("weight")) / F.sum("weight")).alias("class_rate")
    )
    test_df = _predict_probabilities(
        model, feature_groups.where(col("data_split") == "test"), "score"
    )
    test_df = null_safe_join(test_df, class_rates, [c.ENCOUNTER_CLASS], "left").fillna(
        0, ["class_rate"]
    )
    metrics = evaluate_scores(
        test_df,
        "label",
        probabilities=["score"],
        rankings=["class_rate"],
        weight="weight",
    )
    save(metrics, folder, "overdose_score_metrics")
    return _predict_probabilities(model, encounters, "score").select(
        c.ENCOUNTER_ID, "data_split", "label", "score"
    )


def build_discharge_features(
    dataset: Dataset, study: Study = OVERDOSE_STUDY
) -> DataFrame:
    """Return each cohort visit's key, start time, ``label`` and features as of discharge.

    To avoid leakage, features use no other record dated after the visit's stop time. If the recorded stop precedes
    the start, the lookback is therefore anchored at the stop.
    """
    stages = CohortStages(
        dataset,
        study,
        encounter_columns=(c.ENCOUNTER_CLASS,),
        patient_columns=(c.GENDER,),
    )
    labelled_df = with_readmissions(stages.visits, stages.pool, study).withColumn(
        "recorded_start", col(c.START)
    )
    visits = stage(labelled_df.withColumn(c.START, least(c.START, c.STOP)))
    return add_prior_encounter_features(
        stage(with_medications(visits, stages.medications, study)), dataset, study
    ).select(
        *c.VISIT_KEY,
        col("recorded_start").alias(c.START),
        col(c.READMIT_90).alias("label"),
        *(
            expr.cast("double").alias(name)
            for name, expr in _discharge_feature_columns().items()
        ),
    )


def _discharge_feature_columns() -> dict[str, Column]:
    """Return feature expressions by name. Counts are log-transformed so that outliers do not dominate the scale."""
    return {
        "age": col(c.AGE),
        "male": male_flag(col(c.GENDER)),
        "inpatient": flag(col(c.ENCOUNTER_CLASS) == "inpatient"),
        "no_discharge": flag(col(c.STOP).isNull()),
        "stop_before_start": flag(col(c.STOP) < col("recorded_start")),
        "died": died_during_visit(),
        "opioid": col(c.OPIOID_FLAG),
        "medications": log1p(c.MED_COUNT),
        "earlier_overdoses": log1p("prior_overdoses"),
        "overdose_recency": zeroifnull(
            exp(-col("days_since_overdose") / DAYS_PER_YEAR)
        ),
        "recent_encounters": log1p("encounters_365"),
        "recent_emergencies": log1p("emergency_365"),
    }


def _with_categorical_features(dataset: Dataset) -> DataFrame:
    """Return dated encounters with ``traits``: ``name=value`` tokens for type, duration, age group and procedures."""
    category_cols = (c.ENCOUNTER_CLASS, c.ENCOUNTER_CODE, c.ENCOUNTER_DESCRIPTION)
    encounters = (
        dataset.encounters(*VISIT_COLUMNS, *category_cols, c.REASON)
        .where(all_not_null(c.START))
        .distinct()
    )
    # collect_set deduplicates, so each encounter's array is bounded by the number of distinct procedure codes.
    procedures = (
        dataset.procedures(c.ENCOUNTER_ID, "code").dropna().groupBy(c.ENCOUNTER_ID)
    )
    procedures = procedures.agg(
        collect_set(concat(lit("procedure="), "code")).alias("procedures")
    )
    duration_minutes = (col(c.STOP) - col(c.START)).cast("bigint") / 60
    feature_exprs = {
        **{name: lower(trim(name)) for name in category_cols},
        "length": floor(log2(duration_minutes + 1)),
        "age": floor(age_in_years(col(c.BIRTHDATE), col(c.START)) / 10),
    }
    encounter_tokens = array(
        *(
            concat_ws("=", lit(name), expr.cast("string"))
            for name, expr in feature_exprs.items()
        )
    )
    return (
        lookup_join(
            encounters,
            dataset.patients(c.PATIENT_ID, c.BIRTHDATE),
            [c.PATIENT_ID],
            "left",
        )
        .join(procedures, c.ENCOUNTER_ID, "left")
        .withColumn(
            "traits",
            concat(encounter_tokens, coalesce(sort_array("procedures"), array())),
        )
    )


def _train_test_split_column(test_from: date) -> Column:
    return when(col(c.START) < start_of_day(test_from), "train").otherwise("test")


def _add_pseudo_observations(train_df: DataFrame) -> DataFrame:
    """Add a row of weight 0.5 per label (Jeffreys prior), so the model can be fitted even if a class is absent."""
    return union_by_name(
        [
            train_df,
            inline_table(
                train_df.sparkSession, [(0, 0.5), (1, 0.5)], "label int, weight double"
            ),
        ]
    )


def _build_logistic_regression() -> LogisticRegression:
    return LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40, tol=1e-4)


def _save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _predict_probabilities(
    model: PipelineModel, df: DataFrame, output_col: str
) -> DataFrame:
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
