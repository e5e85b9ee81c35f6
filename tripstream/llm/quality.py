"""Document quality by co-training on two views.

One classifier reads the words of a text, the other only its metadata.  Over a
few rounds each labels the unlabelled documents it is sure of for the other
one.  A last small model, fitted on labelled documents neither has seen,
calibrates and combines the two, and all documents are scored by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstream.session import stored

#: About so many labelled documents, and as many unlabelled ones, fit the model.
FIT_ROWS = 20_000

ROUNDS = 2

#: A classifier is sure of a document from this probability of either class on.
SURE = 0.95

#: Words in fewer than this share of the fitting texts are ignored.
LEAST_SHARE = 0.001
VOCABULARY = 1 << 14

#: Documents that score less are rejected.
MIN_SCORE = 0.5

VIEWS = ("text_view", "metadata_view")


def _views(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc`` beside the raw features of both views."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.withColumn("words", F.regexp_extract_all(text, F.lit(r"\p{L}+|[^\p{L}\p{N}\s]+"), F.lit(0)))
    return rows.select(
        "doc",
        F.concat("words", F.array(F.lit(""))).alias("words"),  # so that no vocabulary is empty
        (F.size(F.array_distinct("words")) / F.greatest(F.size("words"), F.lit(1))).alias("variety"),
        F.coalesce(F.col("doc.source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("doc.lang").cast("string"), F.lit("")).alias("lang"),
        F.floor(F.log2(F.length(text) + 1)).cast("string").alias("length"),
    )


def _features(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` of :func:`_views` with the features of both views.

    They only tell whether a text has a word.  Spark makes an object of each word
    to look it up, so repeats would take memory for nothing.
    """
    return model.transform(rows.withColumn("words", F.array_distinct("words")))


def _part(key: Column, salt: int) -> Column:
    """A number from 0 to 1 that depends on ``key`` only."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(1 << 30)) / float(1 << 30)


def _chance(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the probability of a good document as ``name``."""
    scored = model.transform(rows)
    return scored.withColumn(name, vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class QualityModel:
    features: PipelineModel
    views: dict[str, LogisticRegressionModel]
    combined: LogisticRegressionModel

    def view_scores(self, rows: DataFrame) -> DataFrame:
        for name, model in self.views.items():
            rows = _chance(model, rows, f"{name}_score")
        return rows

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs`` as the struct ``doc``, the two views' scores and
        the combined ``score``."""
        rows = self.view_scores(_features(self.features, _views(docs)))
        rows = _chance(self.combined, _logits(rows), "score")
        return rows.select("doc", *(f"{name}_score" for name in VIEWS), "score")


def _logits(rows: DataFrame) -> DataFrame:
    """The views' scores as log odds, the input of the combined model."""
    for name in VIEWS:
        chance = F.least(F.greatest(F.col(f"{name}_score"), F.lit(1e-6)), F.lit(1 - 1e-6))
        rows = rows.withColumn(f"{name}_odds", F.log(chance / (1 - chance)))
    return VectorAssembler(inputCols=[f"{name}_odds" for name in VIEWS], outputCol="odds").transform(rows)


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Learn from ``labels`` (doc_id, good: boolean), at most one row a
    document counting, and from unlabelled rows of ``docs``.

    About ``fit_rows`` of each are taken, chosen by doc_id.  None if the
    labelled rows are not of both kinds.
    """
    known = labels.filter("doc_id is not null and good is not null").groupBy("doc_id").agg(
        F.min(F.col("good").cast("double")).alias("label")
    )
    share = min(1.0, fit_rows / max(1, known.count()))
    picked = known.filter(_part(F.col("doc_id"), 1) < share)
    rest = min(1.0, fit_rows / max(1, docs.count()))
    # Both samples hold about fit_rows short rows.
    used = docs.select("doc_id", "text", "source", "lang")
    rows = used.join(F.broadcast(picked), "doc_id", "left").filter(
        F.col("label").isNotNull() | (_part(F.col("doc_id"), 2) < rest)
    )
    raw = stored(_views(rows), "quality")
    # As a number of texts: given a share, Spark keeps the words of all texts in memory to count them.
    least = max(1.0, LEAST_SHARE * raw.count())
    words = CountVectorizer(inputCol="words", outputCol="counts", binary=True, minDF=least, vocabSize=VOCABULARY)
    features = PipelineModel(
        [
            words.fit(raw),
            VectorAssembler(inputCols=["counts", "variety"], outputCol=VIEWS[0]),
            FeatureHasher(inputCols=["source", "lang", "length"], outputCol=VIEWS[1], numFeatures=1 << 12),
        ]
    )
    ready = _features(features, raw).select("doc.doc_id", F.col("doc.label").alias("label"), *VIEWS).cache()
    kinds = ready.filter("label is not null").groupBy("label").count().collect()
    if len(kinds) < 2:
        return None
    # A quarter of the labelled rows calibrates, unless that would leave too few.
    held = _part(F.col("doc_id"), 3) < (0.25 if min(r["count"] for r in kinds) >= 40 else 0)
    labelled = ready.filter("label is not null")
    train, pool = labelled.filter(~held), ready.filter("label is null")
    taught = {name: train.select("label", name) for name in VIEWS}
    for round_ in range(ROUNDS):
        models = {
            name: LogisticRegression(featuresCol=name, regParam=0.01, maxIter=25).fit(rows)
            for name, rows in taught.items()
        }
        if round_ == ROUNDS - 1:
            break
        for name, other in (VIEWS, VIEWS[::-1]):
            sure = _chance(models[name], pool, "p").filter((F.col("p") >= SURE) | (F.col("p") <= 1 - SURE))
            told = sure.select(F.round("p").alias("label"), other)
            taught[other] = train.select("label", other).unionByName(told)
    model = QualityModel(features, models, None)
    calibrates = labelled.filter(held)
    scored = _logits(model.view_scores(labelled if calibrates.isEmpty() else calibrates))
    combined = LogisticRegression(featuresCol="odds", regParam=0.001, maxIter=25).fit(scored)
    ready.unpersist()
    return QualityModel(features, models, combined)


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, source, lang) as the struct ``doc``,
    its ``score`` (0 to 1), the scores of both views, and ``accepted``.

    Nulls are values like any other, a null text counts as empty.  Repeated
    rows are scored alike.  Where nothing can be learned, because the labels
    are not of both kinds, scores are null and every document is accepted.
    """
    model = fit_quality(docs, labels, fit_rows)
    if model is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in (*(f"{name}_score" for name in VIEWS), "score")]
        scored = docs.select(F.struct("*").alias("doc"), *nothing)
    else:
        scored = model.score(docs)
    return scored.withColumn("accepted", F.coalesce(F.col("score") >= MIN_SCORE, F.lit(True)))
