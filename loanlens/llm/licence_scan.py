"""Licence notices in documents, by a trained paragraph classifier.

Logistic regression over hashed words and word pairs names a paragraph's licence family or
the class unknown; a comparison with the family's known texts confirms the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.licence_texts import LICENCE_TEXTS
from loanlens.llm.samples import label_sample
from loanlens.session import cut_lineage

UNKNOWN = "unknown"
SAMPLE_DOCUMENTS = 600
SAMPLE_PARAGRAPHS = 4000
FALSE_ALARMS = 0.001
MIN_TEMPLATE_SHARE = 0.6


@dataclass
class LicenceModel:
    """Classes by number, the fitted steps, and the least probability that isn't unknown."""

    families: list[str]
    steps: PipelineModel
    min_probability: float


def paragraphs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every non-blank line of every text: ``doc_id, paragraph, line``, counted from 0."""
    lines = docs.select(F.col(id_column).alias("doc_id"), F.posexplode(F.split(F.col(text_column), "\n")).alias("paragraph", "line"))
    return lines.where(F.trim("line") != "")


def known_texts(spark: SparkSession, texts: dict[str, list[str]]) -> DataFrame:
    """One row per known text: ``family, line``."""
    rows = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(line).alias("line")) for family, lines in texts.items() for line in lines))
    return spark.range(1).select(F.inline(rows))


def _word_steps() -> list:
    return [
        RegexTokenizer(inputCol="line", outputCol="words", pattern="[^\\p{L}\\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="word_pairs"),
        SQLTransformer(statement="SELECT *, array_distinct(concat(words, word_pairs)) AS grams FROM __THIS__"),
    ]


def fit_licence_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", texts: dict[str, list[str]] = LICENCE_TEXTS) -> LicenceModel:
    """Fit on the known texts and, as unknown, on a bounded sample of the corpus.

    Of ``SAMPLE_DOCUMENTS`` documents, ``SAMPLE_PARAGRAPHS`` paragraphs at most that share
    no three words in a row with a known text are unknown.  A third of them isn't fitted
    on: the least probability is set so that at most ``FALSE_ALARMS`` of that third pass.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *texts]
    known = known_texts(spark, texts)
    halves = F.array("line", F.substring_index("line", " ", 6), F.concat_ws(" ", F.lit("Note."), "line"), F.concat_ws(" ", "line", F.lit("See the file for details.")))
    positive = known.select("family", F.explode(halves).alias("line"))
    triples = NGram(n=3, inputCol="words", outputCol="triples")
    tokens = Pipeline(stages=[_word_steps()[0], triples]).fit(known)
    named = F.broadcast(tokens.transform(known).select(F.explode("triples").alias("triple")).groupBy().agg(F.collect_set("triple").alias("named")))
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    drawn = label_sample(own, own.where("text is not null").select("doc_id", F.lit(UNKNOWN).alias("label")), SAMPLE_DOCUMENTS)
    plain = tokens.transform(paragraphs(drawn, "doc_id", "text")).crossJoin(named).where(~F.arrays_overlap("triples", "named"))
    plain = plain.orderBy(F.xxhash64("doc_id", "paragraph"), "doc_id", "paragraph").limit(SAMPLE_PARAGRAPHS)
    unknown = cut_lineage(plain.select(F.lit(UNKNOWN).alias("family"), "line", (F.pmod(F.xxhash64("line"), F.lit(3)) == 0).alias("held_out")))
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = unknown.where("not held_out").select("family", "line").unionByName(positive).unionByName(spark.range(1).select(F.lit(UNKNOWN).alias("family"), F.lit("").alias("line")))
    counts = rows.groupBy("family").agg((1 / F.count("*")).alias("weight"))
    rows = cut_lineage(rows.join(F.broadcast(counts), "family").withColumn("label", number.cast("double")).coalesce(2))
    classifier = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, weightCol="weight", probabilityCol="probabilities")
    steps = Pipeline(stages=[*_word_steps(), HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features"), classifier]).fit(rows)
    alarms = steps.transform(unknown.where("held_out")).select(_best_known()["chance"].alias("chance"))
    limit = alarms.agg(F.percentile("chance", F.lit(1 - FALSE_ALARMS))).first()[0]
    return LicenceModel(families, steps, max(0.5, limit or 0.0))


def _best_known() -> Column:
    """Probability and class number of the likeliest class but unknown."""
    chances = vector_to_array("probabilities")
    return F.array_max(F.transform(chances, lambda p, k: F.when(k > 0, F.struct(p.alias("chance"), k.alias("number")))))


def scan_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text", texts: dict[str, list[str]] = LICENCE_TEXTS) -> DataFrame:
    """Find licence notices: ``doc_id, paragraph, licence, probability, template_share``.

    One row for each paragraph (line) of a document that the model gives a family with
    enough probability and that a known text of the family confirms: of the words and word
    pairs of the shorter of the two, ``template_share`` (at least ``MIN_TEMPLATE_SHARE``)
    stand in the other.  All others are unknown and give no row, as do null and empty
    texts.  Repeated rows repeat their results; other columns are not read.
    """
    lines = model.steps.transform(paragraphs(docs, id_column, text_column)).select("doc_id", "paragraph", "grams", _best_known().alias("best"))
    likely = lines.where(F.col("best.chance") >= model.min_probability)
    named = likely.select("doc_id", "paragraph", "grams", F.col("best.chance").alias("probability"), F.element_at(F.array(*map(F.lit, model.families)), F.col("best.number") + 1).alias("licence"))
    grams = Pipeline(stages=_word_steps()).fit(known_texts(docs.sparkSession, texts)).transform(known_texts(docs.sparkSession, texts))
    templates = grams.groupBy(F.col("family").alias("licence")).agg(F.collect_list("grams").alias("templates"))
    share = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "grams")) / F.least(F.size(t), F.size("grams"))))
    compared = named.join(F.broadcast(templates), "licence").withColumn("template_share", share)
    return compared.where(F.col("template_share") >= MIN_TEMPLATE_SHARE).select("doc_id", "paragraph", "licence", "probability", "template_share")
