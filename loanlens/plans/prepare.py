"""Preparation job: profile, drop redundant tenure, derive columns, fit the feature spec
on train, and write processed train and OOT tables in one layout.

The preparation is one ``PipelineModel`` (tenure drop, derived columns, feature
spec) fitted on the training extract and replayed unchanged on the OOT extract
and on any later batch.  The row key is carried through and is never a feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import presets
from loanlens.operators.profiling import describe_columns
from loanlens.plans.customer_reports import diagnostics, redundancy_decision
from loanlens.plans.features import FeatureSpec, FeatureSpecModel
from loanlens.plans.stages import DerivedColumns, DropColumns
from loanlens.session import job_dir
from loanlens.sources.exact_csv import read_exact_csv, write_exact_csv
from loanlens.sources.tables import folder_tag, oot_table, train_table


@dataclass
class Prepared:
    model: PipelineModel
    train: DataFrame
    oot: DataFrame
    tenure_dropped: bool

    @property
    def spec(self) -> FeatureSpecModel:
        return self.model.stages[-1]


def fit_preparation(train: DataFrame) -> tuple[PipelineModel, bool]:
    """Fit tenure drop, derived columns and feature spec on the training extract."""
    decision = redundancy_decision(train).collect()[0]
    drop = [presets.VINTAGE_COL] if decision["dropped"] else []
    pipeline = Pipeline(stages=[DropColumns(columns=drop), DerivedColumns(), FeatureSpec()])
    return pipeline.fit(train), bool(decision["dropped"])


def prepare(train: DataFrame, oot: DataFrame) -> Prepared:
    model, dropped = fit_preparation(train)
    return Prepared(model, model.transform(train), model.transform(oot), dropped)


def prepared_from_folder(spark: SparkSession, folder: str) -> Prepared:
    return prepare(train_table(spark, folder), oot_table(spark, folder))


def spec_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per training column: the four drop/money flags, output name and position.

    Also saves the spec lists next to the job's other outputs.
    """
    p = prepared_from_folder(spark, folder)
    save_spec(spark, p.spec, job_dir(spark, "features", folder_tag(folder), "spec"))
    return spark.createDataFrame(
        p.spec.decision_rows(),
        "column_name string, zero_var boolean, high_missing boolean, corr_drop boolean, monetary boolean, "
        "output_name string, position int",
    )


def save_spec(spark: SparkSession, spec: FeatureSpecModel, path: str) -> None:
    """Write the spec lists (zero_var_drop, high_miss_drop, corr_drop, money, final_keep) as JSON."""
    s = spec.spec()
    row = spark.createDataFrame([tuple(s[k] for k in s)], ", ".join(f"{k} array<string>" for k in s))
    row.coalesce(1).write.mode("overwrite").json(path)


def processed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Processed train and OOT rows in the spec's layout, with the table they came from."""
    p = prepared_from_folder(spark, folder)
    return p.train.select(F.lit("processed_train").alias("source"), "*").unionByName(
        p.oot.select(F.lit("processed_oot").alias("source"), "*")
    )


def prepare_features_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole preparation and write its outputs; return one row per written table.

    Writes the seven diagnostic reports of the raw training table, the processed
    train and OOT tables, the feature spec and the fitted preparation model.  Every
    output is overwritten, so a rerun replaces all of them.
    """
    out = out_dir or job_dir(spark, "prepared", folder_tag(folder))
    train, oot = train_table(spark, folder), oot_table(spark, folder)
    diagnostics(spark, folder).write.mode("overwrite").parquet(f"{out}/diagnostics")
    p = prepare(train, oot)
    p.model.write().overwrite().save(f"{out}/preparation_model")
    save_spec(spark, p.spec, f"{out}/spec")
    rows = []
    for name, df in (("processed_train", p.train), ("processed_oot", p.oot)):
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        cols = written.columns
        rows.append(
            written.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(cols)).cast("int").alias("column_count"),
                F.lit(sum(c.startswith(presets.LOG_PREFIX) for c in cols)).cast("int").alias("log_column_count"),
            )
        )
    return rows[0].unionByName(rows[1])


def csv_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Hand both processed tables to training as CSV files; describe each column as read back."""
    p = prepared_from_folder(spark, folder)
    out = job_dir(spark, "handover", folder_tag(folder))
    found = []
    for name, df in (("processed_train", p.train), ("processed_oot", p.oot)):
        df = df.select(presets.ID_COL, *[c for c in df.columns if c != presets.ID_COL])
        write_exact_csv(df, f"{out}/{name}")
        found.append(describe_columns(read_exact_csv(spark, f"{out}/{name}", df.schema)).select(F.lit(name).alias("table_name"), "*"))
    return found[0].unionByName(found[1])
