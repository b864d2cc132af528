"""Screen areas for a high level of one disease, using their other indicators as predictors."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    log1p,
    row_number,
    signum,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.exact import exact_sum
from vitalmart.functions.text import contains_any, folded
from vitalmart.operators.series import AREA_YEAR_KEY, filter_overall_rows
from vitalmart.skew import lookup
from vitalmart.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    create_scratch_folder,
)

_PLACE_ATTRIBUTES = ["Setting", "RegionName"]
_PREDICTOR_KEY = ["Kind", "Name"]
_MAX_Z_SCORE = 3


def screen_areas(
    observations: DataFrame,
    places: DataFrame,
    topic: str = "Diabetes",
    threshold: int = 14,
    test_every: int = 5,
) -> DataFrame:
    """Score each area and year with the probability that the topic's mean exceeds ``threshold``.

    A logistic regression is trained on labelled area-years, holding out every ``test_every``-th
    area. Its features are the year, the place attributes and the area's z-scores on questions from
    other topics, so it can score areas that never report the target topic. Test areas are also
    excluded from the feature scaling statistics.
    """
    overall_rows = filter_overall_rows(observations, *AREA_YEAR_KEY, "Topic")
    total, count = exact_sum("Own"), F.count("Own")
    is_high = when(total["Excess"] != 0, total["Excess"] > 0).when(
        count > 0, total["Exact"] > count * threshold
    )
    area_years, positive_rate = materialize_with_metric(
        overall_rows.withColumn("Own", when(col("Topic") == topic, col("DataValue")))
        .groupBy(AREA_YEAR_KEY)
        .agg(
            is_high.alias("IsHigh"),
            (col("LocationID") % test_every == 0).alias("IsTest"),
        )
        .withColumn("label", when(~col("IsTest"), col("IsHigh").cast("double"))),
        avg("label"),
    )
    if positive_rate in (None, 0.0, 1.0):
        score = lit(0.5 if positive_rate is None else positive_rate)
    else:
        predictor_values = materialize(
            _build_predictor_values(overall_rows, places, topic)
        )
        training_areas = area_years.filter(all_not_null("label")).select("LocationID")
        training_values = predictor_values.join(
            training_areas, "LocationID", "left_semi"
        )
        predictor_index, num_predictors = materialize_with_count(
            _build_predictor_index(training_values)
        )
        area_years = materialize(
            _with_features(
                area_years, predictor_values, predictor_index, num_predictors
            )
        )
        area_years = _fit_model(area_years.filter(all_not_null("label"))).transform(
            area_years
        )
        score = vector_to_array(col("probability"))[1]
    return area_years.select(*AREA_YEAR_KEY, "IsHigh", "IsTest", score.alias("Score"))


def _build_predictor_values(
    overall_rows: DataFrame, places: DataFrame, topic: str
) -> DataFrame:
    """Return each area's predictors: a ``Level`` per question and a level of 1 per place attribute.

    ``IsOwn`` flags values of the target topic, including spelling variants. Question levels are
    log-transformed to limit the impact of misplaced decimal points.
    """
    signed_log = signum("DataValue") * log1p(F.abs("DataValue"))
    question_levels = (
        overall_rows.filter(all_not_null("Question"))
        .groupBy("LocationID", "Topic", "Question")
        .agg(avg(signed_log).alias("Level"))
        .select(
            "LocationID",
            lit("Question").alias("Kind"),
            folded("Question").alias("Name"),
            "Level",
            (contains_any("Topic", [topic]) | contains_any("Question", [topic])).alias(
                "IsOwn"
            ),
        )
    )
    attributes = places.unpivot(
        "LocationID", _PLACE_ATTRIBUTES, *_PREDICTOR_KEY
    ).filter(all_not_null("Name"))
    return question_levels.unionByName(
        attributes.selectExpr("*", "1D AS Level", "false AS IsOwn")
    )


def _build_predictor_index(predictor_values: DataFrame) -> DataFrame:
    """Return one row per predictor with its feature index (``Slot``), mean and standard deviation.

    A question listed under the target topic in at least half of its rows is excluded entirely,
    including its rows under other topics.
    """
    level = when(~col("IsOwn"), col("Level"))
    return (
        predictor_values.groupBy(_PREDICTOR_KEY)
        .agg(
            avg(level).alias("Mean"),
            stddev_pop(level).alias("Deviation"),
            expr("sum(if(IsOwn, -1, 1)) AS Support"),
        )
        .filter("Support > 0 AND (Kind != 'Question' OR Deviation > 1e-9)")
        .withColumn("Slot", row_number().over(Window.orderBy(*_PREDICTOR_KEY)))
    )


def _with_features(
    area_years: DataFrame,
    predictor_values: DataFrame,
    predictor_index: DataFrame,
    num_predictors: int,
) -> DataFrame:
    """Add ``features``: the year at index 0, then the area's z-scores and one-hot attributes."""
    z_score = (
        f"greatest(least((Level - Mean) / Deviation, {_MAX_Z_SCORE}), -{_MAX_Z_SCORE})"
    )
    area_features = (
        lookup(predictor_values.filter("NOT IsOwn"), predictor_index, _PREDICTOR_KEY)
        .groupBy("LocationID", "Slot")
        .agg(expr(f"avg(if(Kind = 'Question', {z_score}, Level)) AS Score"))
        .groupBy("LocationID")
        .agg(sort_array(collect_list(struct("Slot", "Score"))).alias("Standings"))
    )
    year = expr("array(struct(0 AS Slot, double(YearStart) AS Score))")
    features = _sparse_vector(
        coalesce(concat(year, "Standings"), year), num_predictors + 1
    )
    return area_years.join(area_features, "LocationID", "left").select(
        *area_years.columns, features
    )


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse vector via JSON, since Spark has no built-in function to construct one."""
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["Slot"],
        "values": entries["Score"],
    }
    vector = struct(*(lit(value).alias(name) for name, value in fields.items()))
    vector_json = to_json(struct(vector.alias("features")))
    schema = StructType().add("features", VectorUDT())
    return from_json(vector_json, schema)["features"].alias("features")


def _fit_model(training: DataFrame) -> LogisticRegressionModel:
    """Fit the model, then save and reload it.

    A freshly fitted model references the Spark session, which cannot be serialized into tasks.
    """
    path = f"{create_scratch_folder(training.sparkSession, 'model')}/screening"
    LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(training).save(path)
    return LogisticRegressionModel.load(path)
