"""Toxicity scores from boosted trees over dense text features, calibrated to probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import hash_fold, read_documents, text_udf
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())
# Characters written in place of letters, and the letters they stand for.
DISGUISES = str.maketrans("013457@$", "oieastas")
# Words with such characters between letters.  A match starts where a run of letters does, to take linear time.
DISGUISED = re.compile(r"(?<![^\W\d_])(?:[^\W\d_]++[0-9@$*.\-]++)+[^\W\d_]++")

FEATURES = ("word_density", "stem_density", "hits", "second_person_near_hit", "disguised_hits", "disguised_words",
            "second_person", "capitals", "exclamations", "punctuation")


@dataclass(frozen=True)
class Lexicon:
    """Whole words and word beginnings that mark toxic texts."""

    words: frozenset[str]
    stems: frozenset[str]

    def has(self, word: str) -> bool:
        return word in self.words or any(word[:k] in self.stems for k in STEM_LENGTHS)


def features(text: Column, lexicon: Lexicon) -> Column:
    """The dense features of a whole text, in the order of ``FEATURES``; all 0 for null or empty texts."""

    def start():
        def one(value: str | None) -> list[float]:
            if not value:
                return [0.0] * len(FEATURES)
            lower = value.lower()
            words = WORD.findall(lower)
            n, chars = max(1, len(words)), len(value)
            in_words = [i for i, w in enumerate(words) if w in lexicon.words]
            in_stems = [i for i, w in enumerate(words)
                        if w[:4] in lexicon.stems or w[:5] in lexicon.stems or w[:6] in lexicon.stems]
            hits = set(in_words).union(in_stems)
            near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3):i + 4]) for i in hits)
            disguised = DISGUISED.findall(lower)
            plain = ["".join(WORD.findall(w.translate(DISGUISES))) for w in disguised]
            return [
                len(in_words) / n, len(in_stems) / n, math.log1p(len(hits)), near / n,
                math.log1p(sum(map(lexicon.has, plain))), len(disguised) / n,
                sum(w in SECOND_PERSON for w in words) / n,
                sum(map(str.isupper, value)) / chars, value.count("!") / chars,
                sum(map(value.count, "?.,;:*#$%&|")) / chars,
            ]

        return one

    return text_udf(start, "array<double>")(text)


def learn_lexicon(labelled: DataFrame, min_docs: int = 4, min_share: float = 0.02, min_odds: float = 20.0) -> Lexicon:
    """Words and stems that toxic texts hold far more often than others.

    ``labelled`` has ``text`` and ``toxic``.  A term needs at least
    ``min_docs`` toxic texts and ``min_share`` of them, and must be
    ``min_odds`` times as frequent among toxic texts.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text.as_py() or "").lower()))
                stems = {w[:k] + "+" for w in words for k in STEM_LENGTHS if len(w) >= k}
                counts[toxic.as_py()].update(words | stems)
            seen = list(counts[1])
            yield pa.RecordBatch.from_pydict({"term": seen, "toxic": [counts[1][t] for t in seen], "clean": [0] * len(seen)})
            seen = list(counts[0])
            yield pa.RecordBatch.from_pydict({"term": seen, "toxic": [0] * len(seen), "clean": [counts[0][t] for t in seen]})

    totals = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    n_toxic, n_clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    odds = ((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1))
    found = labelled.mapInArrow(terms, "term string, toxic bigint, clean bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(
        (F.col("toxic") >= max(min_docs, min_share * n_toxic)) & (odds >= min_odds))
    kept = [r["term"] for r in found.select("term").collect()]
    return Lexicon(frozenset(t for t in kept if t[-1] != "+"), frozenset(t[:-1] for t in kept if t[-1] == "+"))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees over the features, and the steps that calibrate them."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    steps: tuple[tuple[float, float], ...]
    base_rate: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, trees: int = 20, depth: int = 3,
                 calibration_folds: int = 4) -> ToxicityModel:
    """A model from the texts of about ``sample_rows`` labelled documents, or all if there are fewer.

    ``labels`` gives ``toxic`` (0 or 1) by ``doc_id``; rows with a null are
    left out.  The sample is drawn by a hash of the id, so only the labels it
    holds, whose number is bounded, are sent to where the texts are.  One of
    ``calibration_folds`` parts, chosen by a hash of the text, calibrates the
    trees' probabilities and trains neither them nor the lexicon.  With one class only, every
    text scores that class's rate.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    drawn = known.filter(draw < sample_rows / max(1, known.count()))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").dropna(),
                    "toxicity-sample")
    counts = sample.agg(F.avg("toxic"), F.countDistinct("toxic")).first()
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(calibration_folds))
    lexicon = learn_lexicon(sample.filter(fold > 0))
    if counts[1] < 2:
        return ToxicityModel(lexicon, None, (), float(counts[0] or 0.0))
    table = stored(sample.select("toxic", features(F.col("text"), lexicon).alias("f"),
                                 fold.alias("fold")),
                   "toxicity-features").select(F.col("toxic").cast("double"), array_to_vector("f").alias("f"), "fold")
    training = table.filter("fold > 0").coalesce(4)
    if training.select("toxic").distinct().count() < 2:
        training = table
    model = GBTClassifier(featuresCol="f", labelCol="toxic", maxIter=trees, maxDepth=depth, seed=7).fit(training)
    raw = model.transform(table.filter("fold = 0")).select("toxic", vector_to_array("probability")[1].alias("p"))
    if raw.isEmpty():
        return ToxicityModel(lexicon, model, (), float(counts[0]))
    fitted = IsotonicRegression(featuresCol="p", labelCol="toxic").fit(raw)
    return ToxicityModel(lexicon, model, tuple(zip(map(float, fitted.boundaries), map(float, fitted.predictions))), float(counts[0]))


def _calibrated(p: Column, steps: tuple[tuple[float, float], ...]) -> Column:
    """``p`` mapped through the steps, linear between them, with a hundredth of ``p`` to order equal steps."""
    if not steps:
        return p
    level = F.when(p <= steps[0][0], F.lit(steps[0][1]))
    for (x0, y0), (x1, y1) in zip(steps, steps[1:]):
        level = level.when(p <= x1, y0 + (p - x0) * ((y1 - y0) / (x1 - x0) if x1 > x0 else 0.0))
    return 0.99 * level.otherwise(F.lit(steps[-1][1])) + 0.01 * p


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability from 0 to 1 that a text is toxic; null and empty texts get a score too."""
    if model.trees is None:
        return docs.withColumn(score_col, F.lit(model.base_rate))
    inputs = [model.trees.getFeaturesCol(), "rawPrediction", "probability", "prediction"]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    scored = model.trees.transform(docs.select(row.alias("row"), array_to_vector(
        features(F.col(text_col), model.lexicon)).alias(inputs[0])))
    score = _calibrated(vector_to_array("probability")[1], model.steps)
    return scored.select("row", score.alias("calibrated")).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c != score_col], F.col("calibrated").alias(score_col))


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out third."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    held_out = hash_fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, read_table(spark, tables, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
