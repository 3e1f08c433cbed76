"""Early-warning model for dropout risk, trained on prior school years.

Features are limited to what is known while a student is still enrolled: absence, grade, age,
statuses and prior-year discipline.
"""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from rollbook import domains
from rollbook.facts.pupils import read_enrollments
from rollbook.facts.statuses import with_same_record_statuses
from rollbook.facts.storage import BY_YEAR
from rollbook.functions.dates import age_on, school_year_start
from rollbook.functions.text import is_one_of
from rollbook.operators.crosswalk import Code
from rollbook.operators.frames import with_columns, project, aggregate_by
from rollbook.operators.joins import lookup
from rollbook.plans.run import Run
from rollbook.session import materialize
from rollbook.sources.run_log import INFO, WARNING
from rollbook.sources.warehouse import Table

DROPOUT_RISKS = Table("dropout_risks", BY_YEAR)
MODEL_FOLDER = "dropout_models"

HIGH_SCHOOL_GRADES = ("09", "10", "11", "12")
RISK_STATUSES = ("economic", "english_learner", "homeless", "migrant", "foster")

_JOB = "predict_dropout_risk"
# L2 penalty across all coefficients. Absence is a percentage, so its small coefficient is barely
# regularized: it dominates on small training sets, and other features gain weight with more data.
_RIDGE_PENALTY = 30
_TYPICAL_AGE_GRADE_OFFSET = 5
_MAX_YEARS_OVER_AGE = 3


def build_labeled_examples(run: Run) -> DataFrame:
    """Return each high school enrollment with its ``inputs`` features and ``dropped_out`` label."""
    df = run.codes.standardize(
        read_enrollments(run).filter(is_one_of("grade_level", *HIGH_SCHOOL_GRADES)),
        exit_type=Code("exit_type", domains.EXIT_TYPE),
    )
    df = with_columns(
        _with_prior_year_discipline_count(
            with_same_record_statuses(df, run, *RISK_STATUSES), run
        ),
        absence="least(greatest(try_divide(double(days_absent), school_days), 0), 1)",
        grade="try_cast(grade_level AS int)",
        age=age_on(school_year_start()),
    )
    feature_exprs = [
        "absence * 100",
        "grade",
        f"least(greatest(age - grade - {_TYPICAL_AGE_GRADE_OFFSET}, 0), {_MAX_YEARS_OVER_AGE})",
        "log1p(coalesce(actions, 0))",
        *(f"IF({status}, 1, 0)" for status in RISK_STATUSES),
    ]
    return project(
        df,
        "enrollment_id",
        "school_year",
        dropped_out=is_one_of("exit_type", domains.DROPOUT),
        inputs=f"array({', '.join(feature_exprs)})",
    )


def _with_prior_year_discipline_count(df: DataFrame, run: Run) -> DataFrame:
    """Add ``actions``, the student's number of disciplinary actions in the prior year.

    A cumulative count would grow with the available history and overstate risk in later years.
    """
    action_counts_df = aggregate_by(
        run.staging.table("discipline"),
        ["student_id", "school_year"],
        actions="count(*)",
    )
    return lookup(
        df,
        action_counts_df,
        {"student_id": "student_id", "school_year": "school_year - 1"},
    )


def _with_label_and_features(df: DataFrame) -> DataFrame:
    labeled_df = with_columns(df, label="double(dropped_out)")
    return labeled_df.withColumn("features", array_to_vector("inputs"))


def _train_and_score(run: Run, train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Train on ``train_df``, save the model, and score ``current_df`` with the saved model."""
    row_count, dropout_count = aggregate_by(
        train_df, [], rows="count(*)", left="count_if(dropped_out)"
    ).first()
    if dropout_count in (0, row_count):
        run.log.add(
            _JOB,
            WARNING,
            message="Earlier years lack an outcome; no model was learned.",
        )
        return with_columns(current_df, risk="1D" if dropout_count else "0D")
    model_path = (run.warehouse.root / MODEL_FOLDER / uuid.uuid4().hex).path
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY / row_count, standardization=False
    )
    estimator.fit(_with_label_and_features(train_df)).save(model_path)
    run.log.add(_JOB, INFO, message=f"The model is {model_path}")
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_label_and_features(current_df)
    )
    return scored_df.withColumn("risk", vector_to_array("probability")[1])


def predict_dropout_risk(
    spark: SparkSession, staging_dir: str, school_year: int = 2024, **options
) -> DataFrame:
    """Write each high school enrollment's predicted risk and actual outcome for ``school_year``.

    The run log records the saved model's path and its area under the ROC curve for that year.
    """
    run = Run.start(spark, staging_dir, **options).with_settings(collection=None)
    examples_df = materialize(
        build_labeled_examples(run).filter(f"school_year <= {school_year:d}")
    )
    year_filter = f"school_year = {school_year:d}"
    scored_df = _train_and_score(
        run, examples_df.filter(f"NOT ({year_filter})"), examples_df.filter(year_filter)
    )
    output_cols = ("enrollment_id", "dropped_out", "risk")
    row_count = run.warehouse.replace(
        DROPOUT_RISKS,
        project(scored_df, *output_cols, "school_year"),
        {"school_year": [school_year]},
    )
    risks_df = project(
        run.warehouse.read(DROPOUT_RISKS).filter(year_filter), *output_cols
    )
    if row_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        auc = evaluator.evaluate(with_columns(risks_df, label="double(dropped_out)"))
        run.log.add(
            _JOB,
            INFO,
            row_count,
            f"Area under the ROC curve for {school_year}: {auc:.3f}",
        )
    return risks_df
