"""Candidate classifiers, the training run that picks a champion, and batch scoring.

Every candidate is a ``Pipeline``: null fill of numeric features, category
indexes of text features, then either population scaling and one-hot codes
(logistic regression) or plain ordered codes (tree models), a vector assembler
and the classifier.  The champion is saved as one ``PipelineModel`` holding the
preparation stages too, so scoring a raw batch is a single ``transform``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import presets
from loanlens.operators import evaluation as ev
from loanlens.operators.profiling import distinct_counts
from loanlens.operators.split import in_fixed_order, split_rows_table
from loanlens.plans.binned_forest import BinnedForest
from loanlens.plans.leafwise_boosting import BinnedTable, LeafwiseBoosting, binned_table
from loanlens.plans.prepare import Prepared, prepare
from loanlens.plans.features import FeatureSpecModel
from loanlens.plans.stages import DerivedColumns, DropColumns, FillNumeric, HashedCodes, OrdinalCodes, PopulationScaler
from loanlens.session import cut_lineage, job_dir, path_kind, stage_table
from loanlens.sources.tables import folder_tag, oot_table, train_table

ID, LABEL = presets.ID_COL, presets.LABEL_COL

# Text features with more distinct values are coded by hashes, so that no list of values grows with the data.
MAX_CATEGORIES = 100_000

# Slot of the models that the training job saves.
INCUMBENT = "incumbent"

# Model sizes of the candidates.
LOGISTIC_MAX_ITER = 1000
TREE_DEPTH = 8
FOREST_TREES = 100
FOREST_DEPTH = 10
DEEP_BOOST = {"rounds": 100, "rate": 0.3, "maxDepth": 6, "maxLeaves": 64, "minRows": 20}
LIGHT_BOOST = {"rounds": 100, "rate": 0.1, "maxLeaves": 31, "minRows": 20}


def feature_columns(processed: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric and text model inputs of a processed table (key, label and bands excluded)."""
    skip = {ID, LABEL, *presets.NON_FEATURE_COLUMNS}
    numeric, text = [], []
    for f in processed.schema.fields:
        if f.name in skip:
            continue
        (numeric if isinstance(f.dataType, T.NumericType) else text).append(f.name)
    return numeric, text


def classifier(name: str, n_train: int, seed: int = presets.SEED):
    """The candidate classifier ``name``; weighted ones read the ``weight`` column."""
    common = {"featuresCol": "features", "labelCol": "__label", "seed": seed} if name != "logistic" else {}
    if name == "logistic":
        return LogisticRegression(
            featuresCol="features", labelCol="__label", weightCol="weight", maxIter=LOGISTIC_MAX_ITER,
            regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
        )
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=TREE_DEPTH, impurity="gini", weightCol="weight", **common)
    if name == "random_forest":
        return BinnedForest(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, **common)
    if name in ("boosted_deep", "boosted_light"):
        return LeafwiseBoosting(featuresCol="features", labelCol="__label", **(DEEP_BOOST if name == "boosted_deep" else LIGHT_BOOST))
    raise ValueError(f"unknown model {name}")


def wide_categories(df: DataFrame, text: Sequence[str], limit: int | None = None) -> list[str]:
    """Text features with more values than Spark's driver should be sent for indexing."""
    if not text:
        return []
    return [r["column_name"] for r in distinct_counts(df.select(*text)).where(F.col("distinct_count") > (limit or MAX_CATEGORIES)).collect()]


def model_pipeline(name: str, numeric: list[str], text: list[str], n_train: int, hashed: Sequence[str] = ()) -> Pipeline:
    """Feature encoding and the classifier ``name`` as one Pipeline; ``hashed`` text features are coded by hashes."""
    idx = [f"{c}__idx" for c in text]
    stages = [FillNumeric(columns=numeric)]
    listed = [c for c in text if c not in hashed]
    if listed:
        stages.append(StringIndexer(inputCols=listed, outputCols=[f"{c}__idx" for c in listed], handleInvalid="keep", stringOrderType="frequencyDesc"))
    if hashed:
        stages.append(HashedCodes(inputCols=[*hashed], outputCols=[f"{c}__idx" for c in hashed]))
    if name == "logistic":
        stages.append(PopulationScaler(inputCols=numeric, suffix="__z"))
        inputs = [f"{c}__z" for c in numeric]
        if text:
            ohe = [f"{c}__ohe" for c in text]
            stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"))
            inputs += ohe
    else:
        inputs = list(numeric)
        if text:
            codes = [f"{c}__code" for c in text]
            stages.append(OrdinalCodes(inputCols=idx, outputCols=codes))
            inputs += codes
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    stages.append(classifier(name, n_train))
    return Pipeline(stages=stages)


def with_weights(train_part: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add ``__label`` (double) and balanced ``weight`` = n / (k * n_c) for the row's class.

    The classes are counted in ``counted`` where the same rows are cheaper to read there.
    """
    counts = (train_part if counted is None else counted).groupBy(LABEL).agg(F.count(F.lit(1)).alias("__nc")).collect()
    n = float(sum(r["__nc"] for r in counts))
    w = train_part.sparkSession.createDataFrame([(r[LABEL], n / (len(counts) * r["__nc"])) for r in counts], T.StructType([train_part.schema[LABEL], T.StructField("weight", T.DoubleType())]))
    # One row per class: a broadcast of a table of proven tiny size.
    out = train_part.join(F.broadcast(w), LABEL, "left")
    return out.withColumn("__label", F.col(LABEL).cast("double"))


def probability_of_one(df: DataFrame) -> DataFrame:
    """Add ``predicted_proba`` (probability of class 1) and ``predicted_class`` (>= 0.5 is 1)."""
    p = vector_to_array(F.col("probability"))[1]
    return df.withColumn("predicted_proba", p).withColumn(
        "predicted_class", (F.col("predicted_proba") >= F.lit(presets.THRESHOLD)).cast("int")
    )


class TrainingData:
    """Processed tables, the stratified split of processed train, and the preparation model.

    ``train`` takes the place of the folder's training extract where given.
    """

    def __init__(self, spark: SparkSession, folder: str, train: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        train = train_table(spark, folder) if train is None else train
        self.prepared: Prepared = prepare(train, oot_table(spark, folder))
        # The raw rows are split, as the split report does, and then prepared part by part.
        # The split is stored: every part reads it.
        self.split = stage_table(split_rows_table(train, out_cols=None))
        parts = {p: self.prepared.model.transform(self.split.where(F.col("split") == p).drop("split")) for p in ("train", "validation")}
        self.train_part = cut_lineage(with_weights(in_fixed_order(parts["train"]), parts["train"]))
        self.validation = parts["validation"]
        self.numeric, self.text = feature_columns(self.prepared.train)
        self.hashed = wide_categories(self.train_part, self.text)
        self.n_train = self.train_part.count()
        self._binned: tuple[PipelineModel, BinnedTable] | None = None
        self._binning = Lock()

    def fit(self, name: str) -> PipelineModel:
        pipeline = model_pipeline(name, self.numeric, self.text, self.n_train, self.hashed)
        *encoding, learner = pipeline.getStages()
        if not isinstance(learner, (BinnedForest, LeafwiseBoosting)):
            return pipeline.fit(self.train_part)
        encoder, table = self.binned(encoding)
        return PipelineModel(stages=[*encoder.stages, learner.fit_binned(table)])

    def binned(self, encoding: list) -> tuple[PipelineModel, BinnedTable]:
        """The fitted encoding of the trees' inputs and the binned rows, made once for all models that use them."""
        with self._binning:
            if self._binned is None:
                encoder = Pipeline(stages=encoding).fit(self.train_part)
                self._binned = encoder, binned_table(encoder.transform(self.train_part), "features", "__label")
            return self._binned

    def full_model(self, fitted: PipelineModel) -> PipelineModel:
        """Preparation stages followed by the fitted model stages."""
        return PipelineModel(stages=[*self.prepared.model.stages, *fitted.stages])


def model_part(full: PipelineModel) -> PipelineModel:
    """The stages of a full pipeline after its preparation stages (for processed rows)."""
    prep = (DropColumns, DerivedColumns, FeatureSpecModel)
    return PipelineModel(stages=[s for s in full.stages if not isinstance(s, prep)])


def _model_dir(spark: SparkSession, folder: str, name: str, slot: str = INCUMBENT) -> str:
    """Folder of a saved model; each slot has its own candidates and champion."""
    return job_dir(spark, "models", folder_tag(folder), slot, name)


def candidate_model(spark: SparkSession, folder: str, name: str, data: TrainingData | None = None) -> PipelineModel:
    """Fit candidate ``name`` on today's tables and save its full pipeline."""
    path = _model_dir(spark, folder, name)
    data = data or TrainingData(spark, folder)
    model = data.full_model(data.fit(name))
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_oot_with(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Fit candidate ``name`` and score every raw OOT row with its full pipeline."""
    model = candidate_model(spark, folder, name)
    scored = probability_of_one(model.transform(oot_table(spark, folder)))
    return scored.select(ID, LABEL, "predicted_proba")


def fit_candidates(spark: SparkSession, folder: str, data: TrainingData, names, parallelism: int, slot: str = INCUMBENT) -> None:
    """Fit and save the named candidates, ``parallelism`` at a time.

    Each fit is a sequence of Spark jobs; running several from driver threads lets
    the cluster work on one model's small iterative jobs while another waits, as
    cross-validation with parallelism does.
    """

    def one(name: str) -> None:
        full = data.full_model(data.fit(name))
        full.write().overwrite().save(_model_dir(spark, folder, name, slot))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for f in [pool.submit(one, n) for n in names]:
            f.result()


def train_select_report_run(
    spark: SparkSession, folder: str, run_id: str | None = None, names=presets.MODEL_ORDER,
    parallelism: int = len(presets.MODEL_ORDER), train: DataFrame | None = None, slot: str = INCUMBENT,
) -> dict[str, DataFrame]:
    """Fit every candidate on the training part, rank them on validation AUC, keep the
    champion, score OOT with it and write the run's report tables.

    The validation and OOT scores are written as a score table of the same shape
    as stored scores (run, model, data set, key, label, score), so the run report
    comes from the same report code.  Returns the written tables by name.  ``train`` takes
    the place of the training extract where given; models and reports are kept per ``slot``.
    """
    from loanlens.plans.score_reports import run_report_tables
    from loanlens.sources.sinks import write_partitioned

    run_id = run_id or "run_" + _dt.datetime.now(_dt.timezone.utc).strftime("%Y_%m_%d_%H_%M_%S")
    data = TrainingData(spark, folder, train)
    base = job_dir(spark, "training", folder_tag(folder), slot)
    stamp = F.current_timestamp()
    fit_candidates(spark, folder, data, names, parallelism, slot)
    scored = []
    for name in names:
        model = model_part(PipelineModel.load(_model_dir(spark, folder, name, slot)))
        val = probability_of_one(model.transform(data.validation))
        scored.append(val.select(F.lit(name).alias("model_name"), F.lit("Validation").alias("dataset"), ID, LABEL,
                                 F.col("predicted_proba").alias("score")))
    val_scores = scored[0]
    for s in scored[1:]:
        val_scores = val_scores.unionByName(s)
    val_scores = val_scores.select(F.lit(run_id).alias("run_id"), "*", stamp.alias("scored_at"))
    write_partitioned(val_scores, f"{base}/scores", "run_id")
    stored = spark.read.parquet(f"{base}/scores").where(F.col("run_id") == run_id)
    from loanlens.plans.score_reports import champion_table

    champ = champion_table(stored).collect()[0]["Champion_Model"]
    champion = PipelineModel.load(_model_dir(spark, folder, champ, slot))
    champion.write().overwrite().save(_model_dir(spark, folder, "champion", slot))
    spark.createDataFrame([(run_id, champ)], "run_id string, champion string").coalesce(1).write.mode(
        "overwrite"
    ).json(_model_dir(spark, folder, "champion_name", slot))
    oot = probability_of_one(champion.transform(oot_table(spark, folder)))
    oot_scores = oot.select(
        F.lit(run_id).alias("run_id"), F.lit(champ).alias("model_name"), F.lit("OOT").alias("dataset"), ID, LABEL,
        F.col("predicted_proba").alias("score"), stamp.alias("scored_at"),
    )
    oot_scores.write.mode("append").partitionBy("run_id").parquet(f"{base}/scores")
    stored = spark.read.parquet(f"{base}/scores").where(F.col("run_id") == run_id)
    tables = run_report_tables(stored)
    feature_count = len(data.numeric) + len(data.text)
    tables["metadata"] = tables["metadata"].withColumn("Feature_Count", F.lit(feature_count).cast("int"))
    out = {}
    for name, t in tables.items():
        write_partitioned(t, f"{base}/reports/{name}", "run_id")
        out[name] = spark.read.parquet(f"{base}/reports/{name}").where(F.col("run_id") == run_id)
    return out


def champion_model(spark: SparkSession, folder: str, slot: str = INCUMBENT) -> tuple[PipelineModel, str]:
    """The slot's saved champion and its name; the training job runs first when no incumbent is saved."""
    path = _model_dir(spark, folder, "champion", slot)
    if slot == INCUMBENT and path_kind(spark, _model_dir(spark, folder, "champion_name")) is None:
        train_select_report_run(spark, folder)
    name = spark.read.json(_model_dir(spark, folder, "champion_name", slot)).collect()[0]["champion"]
    return PipelineModel.load(path), name


def run_training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job: one metrics row per candidate on validation, one for the champion on OOT."""
    tables = train_select_report_run(spark, folder)
    columns = ["Dataset", "Model", "AUC", "Accuracy", "Precision", "Recall", "F1", "KS", "Lift_Top10"]
    return tables["metrics_validation"].select(columns).unionByName(tables["metrics_oot"].select(columns))


def candidate_validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the five candidates on one training split and evaluate each on the validation part."""
    data = TrainingData(spark, folder)
    fit_candidates(spark, folder, data, presets.MODEL_ORDER, len(presets.MODEL_ORDER))
    scored = None
    for name in presets.MODEL_ORDER:
        model = model_part(PipelineModel.load(_model_dir(spark, folder, name)))
        val = probability_of_one(model.transform(data.validation))
        s = val.select(F.lit(name).alias("model_name"), F.lit("Validation").alias("dataset"), ID, LABEL,
                       F.col("predicted_proba").alias("score"))
        scored = s if scored is None else scored.unionByName(s)
    # The evaluation reads the scores several times.
    m = ev.evaluate(stage_table(scored), ["model_name", "dataset"])
    return m.select(F.col("dataset").alias("Dataset"), F.col("model_name").alias("Model"),
                    "AUC", "Accuracy", "Precision", "Recall", "F1", "KS", "Lift_Top10")


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic model on the standardised drivers."""
    return fit_driver_coefficients(train_table(spark, folder), presets.LOGISTIC_DRIVERS)


def fit_driver_coefficients(train: DataFrame, drivers: Sequence[str]) -> DataFrame:
    """Fit on every row: one row per driver and one for the intercept, ``term, coefficient``.

    Nulls count as 0.  The objective is half the squared coefficients plus the sum of
    class-balanced log losses; MLlib divides that sum by the weights' total, the number
    of rows, hence the penalty of one over it.
    """
    filled = train.select(LABEL, *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in drivers))
    stats = filled.agg(F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{k}{c}") for c in drivers for k, f in (("m_", F.mean), ("s_", F.stddev_pop)))).first()
    scaled = filled.select(LABEL, *(((F.col(c) - stats[f"m_{c}"]) / (stats[f"s_{c}"] or 1.0)).alias(c) for c in drivers))
    rows = VectorAssembler(inputCols=list(drivers), outputCol="features").transform(cut_lineage(with_weights(scaled)))
    fitted = LogisticRegression(labelCol="__label", weightCol="weight", regParam=1 / stats["n"], standardization=False, tol=1e-12, maxIter=500).fit(rows)
    found = [*zip(drivers, fitted.coefficients.toArray().tolist(), strict=True), ("intercept", float(fitted.intercept))]
    return train.sparkSession.createDataFrame(found, "term string, coefficient double")


def batch_score_oot(spark: SparkSession, folder: str) -> DataFrame:
    """Score the OOT rows with the saved champion (loaded with its preparation)."""
    model, _ = champion_model(spark, folder)
    scored = probability_of_one(model.transform(oot_table(spark, folder)))
    return scored.select(ID, LABEL, "predicted_proba", "predicted_class")


def decision_tree_oot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted Gini tree of depth 8 fitted on the training part; OOT probabilities."""
    return score_oot_with(spark, folder, "decision_tree")


def random_forest_oot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted forest of 100 bootstrap trees fitted on the training part; OOT probabilities."""
    return score_oot_with(spark, folder, "random_forest")


def boosted_deep_oot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted boosting, 100 rounds of depth 6 at rate 0.3; OOT probabilities."""
    return score_oot_with(spark, folder, "boosted_deep")


def boosted_light_oot_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted boosting, 100 rounds at rate 0.1 of trees with up to 31 leaves of 20 rows or more; OOT probabilities."""
    return score_oot_with(spark, folder, "boosted_light")


def assembled_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The model input of every processed training row under both encodings.

    ``scaled_one_hot`` (numeric columns standardised, then one-hot text codes) feeds
    the logistic model; ``ordinal_codes`` (numeric columns with nulls as 0, then
    text codes) feeds the tree models.  Numeric inputs come first, then the others.
    """
    prepared = prepare(train_table(spark, folder), oot_table(spark, folder))
    numeric, text = feature_columns(prepared.train)
    # Every encoding reads the rows several times.
    processed = stage_table(prepared.train.select(ID, LABEL, *numeric, *text))
    hashed = wide_categories(processed, text)
    n = 1
    out = None
    for encoding, name in (("scaled_one_hot", "logistic"), ("ordinal_codes", "decision_tree")):
        stages = model_pipeline(name, numeric, text, n, hashed).getStages()[:-1]
        fitted = Pipeline(stages=stages).fit(processed)
        rows = fitted.transform(processed).select(
            F.lit(encoding).alias("encoding"), ID, LABEL,
            vector_to_array(F.col("features")).alias("features"),
        ).withColumn("n_inputs", F.size("features"))
        out = rows if out is None else out.unionByName(rows)
    return out
