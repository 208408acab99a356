"""Models learned from the hand-matched sample, with Spark ML.

Features are computed per id (or per candidate) with DataFrame expressions;
the learner is Spark ML's distributed logistic regression, so training and
scoring scale with the tables.
"""

from __future__ import annotations

import functools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuelink.functions import rules, text
from cuelink.operators import evaluation, matching
from cuelink.operators.frames import materialize
from cuelink.sources.schemas import ID

ACCEPT_FEATURES = ("f_similarity", "f_log_distance", "f_writer_hit", "f_log_candidates", "f_relative_distance")

# Sample ids are dealt into so many parts; each part is judged by a model of the others.
FOLDS = 5


def match_features(scored: DataFrame) -> DataFrame:
    """Per id: the winner and features of its outcome and candidates."""
    win = matching.pick_winners_with(
        scored, [F.sum("candidates_with_song").alias("candidates_with_song")]
    )
    length = F.greatest(F.length("input_title"), F.lit(1))
    return win.withColumns(
        {
            "f_similarity": F.col("similarity") / float(rules.WRITER_HIT_POINTS),
            "f_log_distance": F.log1p(F.col("distance").cast("double")),
            "f_writer_hit": (F.col("similarity") >= rules.WRITER_HIT_POINTS).cast("double"),
            "f_log_candidates": F.log1p(F.col("candidates_with_song").cast("double")),
            "f_relative_distance": F.col("distance") / length,
        }
    )


def training_rows(features: DataFrame, winners: DataFrame, sample: DataFrame) -> DataFrame:
    """Sample rows with a non-empty code, labelled 1 when our code agrees."""
    flags = evaluation.agreement_flags(evaluation.match_report(winners, sample, how="inner"))
    labelled = flags.where(F.col("given_code").isNotNull() & (F.col("given_code") != "")).select(
        F.col(ID).alias("_tid"), (F.col("code_result") == "1").cast("double").alias("label")
    )
    return features.join(labelled, features[ID] == labelled["_tid"]).drop("_tid")


def fit_acceptance(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(ACCEPT_FEATURES), outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.01, labelCol="label", featuresCol="features")
    return Pipeline(stages=[assembler, lr]).fit(train)


def _probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    p = vector_to_array("probability")[1]
    return model.transform(rows).withColumn("probability", p).drop("features", "rawPrediction", "prediction")


def match_acceptance_model(
    reports: DataFrame, lookup: DataFrame, catalog: DataFrame, sample: DataFrame, model_dir: str
) -> DataFrame:
    """Probability that each id's winning song is right, learned from the sample.

    Trains on all sample rows with a code and scores every non-NULL id; ids
    without a candidate that has a catalog row get NULL.  ``model_dir``
    receives the fitted pipeline (model), the sample rows with the probability
    of a model that did not see their id (judged), and the figures of
    :func:`acceptance_quality` over them (quality).
    """
    features, labelled = _labelled_features(reports, lookup, catalog, sample)
    if not labelled.take(1):
        raise ValueError("the hand-matched sample has no row with a song code to learn from")
    model = fit_acceptance(labelled)
    model.write().overwrite().save(f"{model_dir}/model")
    acceptance_quality(_judged(labelled), model_dir)
    accepted = F.when(F.col("candidates_with_song") > 0, F.col("probability")).cast("double")
    return _probability(model, features).select(ID, accepted.alias("accept_probability"))


def _labelled_features(
    reports: DataFrame, lookup: DataFrame, catalog: DataFrame, sample: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The features of every id, and those of the sample rows with a code, labelled."""
    features = materialize(match_features(matching.line_bests(reports, lookup, catalog).drop("input_writers")))
    return features, materialize(training_rows(features, features, sample))


def _judged(labelled: DataFrame) -> DataFrame:
    """(id, label, probability) of the sample rows with a song, each from a model that saw no row of its id.

    Ids are dealt to folds by a hash.  A label that occurs under two ids or
    more is dealt to two folds or more, so that every model learns both labels.
    """
    ids = labelled.groupBy("label").agg(F.countDistinct(ID).alias("ids"))
    for seed in range(100):
        dealt = labelled.withColumn("fold", F.pmod(F.xxhash64(ID, F.lit(seed)), F.lit(FOLDS)))
        spread = dealt.groupBy("label").agg(F.countDistinct("fold").alias("folds")).join(ids, "label")
        if not spread.where((F.col("ids") > 1) & (F.col("folds") < 2)).take(1):
            break
    out = []
    for fold in range(FOLDS):
        held = dealt.where((F.col("fold") == fold) & F.col("database_song_code").isNotNull())
        rest = dealt.where(F.col("fold") != fold)
        judged = _probability(fit_acceptance(rest), held) if rest.take(1) else held.withColumn("probability", F.lit(None).cast("double"))
        out.append(judged.select(ID, F.col("label").cast("int").alias("label"), "probability"))
    return functools.reduce(DataFrame.unionByName, out)


def acceptance_quality(judged: DataFrame, folder: str) -> DataFrame:
    """One row: how many rows were judged and how many are right, and the area under the ROC curve.

    The area is the share of (right row, wrong row) pairs in which the right
    one has the higher probability, ties counting half; it is NULL if a label
    occurs under fewer than two ids.  The judged rows and the figures are
    written to ``folder``.
    """
    spark = judged.sparkSession
    judged.write.mode("overwrite").parquet(f"{folder}/judged")
    rows = spark.read.schema(judged.schema).parquet(f"{folder}/judged")
    right = F.count(F.when(F.col("label") == 1, 1))
    counts = rows.agg(
        F.count(F.lit(1)).alias("judged_rows"), right.alias("right_rows"),
        F.countDistinct(F.when(F.col("label") == 1, F.col(ID))).alias("_right_ids"),
        F.countDistinct(F.when(F.col("label") == 0, F.col(ID))).alias("_wrong_ids"),
    )
    area = pairs_won(rows).agg(F.sum("won").alias("_won"))
    enough = (F.col("_right_ids") > 1) & (F.col("_wrong_ids") > 1)
    pairs = F.col("right_rows") * (F.col("judged_rows") - F.col("right_rows"))
    figures = counts.join(area).select("judged_rows", "right_rows", F.when(enough, F.col("_won") / pairs).alias("auc"))
    figures.write.mode("overwrite").parquet(f"{folder}/quality")
    return spark.read.schema(figures.schema).parquet(f"{folder}/quality")


def pairs_won(rows: DataFrame, bins: int = 1000) -> DataFrame:
    """Per distinct probability, how many (right, wrong) pairs its right rows win, ties counting half.

    Wrong rows below are counted in two steps, first over ``bins`` equal
    ranges of probability and then inside each, so no task sorts all rows.
    """
    wrong = F.count(F.when(F.col("label") == 0, 1))
    values = rows.groupBy(F.floor(F.col("probability") * bins).alias("bin"), "probability").agg(
        wrong.alias("wrong"), F.count(F.when(F.col("label") == 1, 1)).alias("right")
    )
    below = values.groupBy("bin").agg(F.sum("wrong").alias("in_bin")).select(
        "bin", F.coalesce(F.sum("in_bin").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below")
    )
    inside = F.coalesce(F.sum("wrong").over(Window.partitionBy("bin").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return values.withColumn("inside", inside).join(below, "bin").select(
        "probability", (F.col("right") * (F.col("below") + F.col("inside") + F.col("wrong") / 2)).alias("won")
    )


def match_acceptance_quality(
    reports: DataFrame, lookup: DataFrame, catalog: DataFrame, sample: DataFrame, folder: str
) -> DataFrame:
    """How well the acceptance model tells right from wrong matches of ids that it was not trained on.

    Only the sample's ids are linked.
    """
    _, labelled = _labelled_features(evaluation.sampled(reports, sample), lookup, catalog, sample)
    return acceptance_quality(_judged(labelled), folder)


def candidate_features(scored: DataFrame) -> DataFrame:
    """Per candidate: tokens found, their characters, tokens missed, title distance."""
    found = F.filter("writer_tokens", lambda t: F.col("cleaned_writers").contains(t))
    hits = F.coalesce(F.size(found), F.lit(0))
    usable = F.col("cleaned_writers").isNotNull() & F.col("writer_tokens").isNotNull()
    return scored.withColumns(
        {
            "hits": F.when(usable, hits).otherwise(0).cast("double"),
            "hit_chars": F.when(usable, F.aggregate(found, F.lit(0), lambda a, t: a + F.length(t))).otherwise(0).cast("double"),
            "misses": F.when(usable, F.size("writer_tokens") - hits).otherwise(0).cast("double"),
            "title_distance": F.col("distance").cast("double"),
        }
    )


SCORE_FEATURES = ("hits", "hit_chars", "misses", "title_distance")
# The fixed scheme: points per hit, per hit character, per miss; distance
# only breaks ties.
FIXED_WEIGHTS = (
    float(rules.WRITER_HIT_POINTS),
    float(rules.WRITER_HIT_POINTS_PER_CHAR),
    float(rules.WRITER_MISS_POINTS),
    0.0,
)


def learn_score_weights(
    reports: DataFrame, lookup: DataFrame, catalog: DataFrame, sample: DataFrame
) -> DataFrame:
    """Refit the weights of hits, hit characters, misses and distance.

    Every candidate song of a sample id (with a non-empty sample code) is a
    training row, labelled 1 when its short code is the sample's.  The
    logistic-regression coefficients are the learned weights; they are also
    shown rescaled so that a hit is worth as much as in the fixed scheme.
    """
    spark = reports.sparkSession
    scored = candidate_features(matching.scored_candidates(evaluation.sampled(reports, sample), lookup, catalog))
    gold = sample.where(
        F.col("database_song_code_matched400").isNotNull() & (F.col("database_song_code_matched400") != "")
    ).select(
        F.col("unique_input_record_identifier_matched400").alias("_gid"),
        F.col("database_song_code_matched400").alias("_given"),
    ).distinct()
    rows = scored.where(F.col("database_song_code").isNotNull()).join(gold, F.col(ID) == F.col("_gid"))
    rows = rows.withColumn(
        "label", (text.short_song_code("database_song_code") == F.col("_given")).cast("double")
    )
    if rows.limit(1).count() == 0:
        coefficients = [None] * len(SCORE_FEATURES)
    else:
        assembler = VectorAssembler(inputCols=list(SCORE_FEATURES), outputCol="features")
        lr = LogisticRegression(maxIter=100, regParam=0.001, labelCol="label", featuresCol="features")
        model = Pipeline(stages=[assembler, lr]).fit(rows).stages[-1]
        coefficients = [float(c) for c in model.coefficients.toArray()]
    scale = (
        FIXED_WEIGHTS[0] / coefficients[0]
        if coefficients[0] is not None and coefficients[0] > 0
        else None
    )
    out = [
        (name, fixed, None if c is None or scale is None else c * scale, c)
        for name, fixed, c in zip(SCORE_FEATURES, FIXED_WEIGHTS, coefficients)
    ]
    return spark.createDataFrame(
        out, "feature string, fixed_weight double, learned_weight double, coefficient double"
    )
