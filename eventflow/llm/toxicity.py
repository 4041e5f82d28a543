"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

The features are the densities of two lexicons, how near their words stand to
the second person, and the rates of capitals, punctuation and obfuscated
spellings.  One lexicon is a short list of insults; the other is learned from
labelled texts, so that languages without a list are covered.  Lexicon, trees
and calibration learn from separate thirds of the labelled rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.textops import plain_words, read_table, utf8

#: At most so many labelled rows are learned from (those with the smallest hash of their id), and
#: at most so many words, the most telling ones, are kept.
TRAINING_ROWS = 15_000
LEARNED_WORDS = 2_000
#: Fewer toxic rows than this in a third give no usable trees; the insult list alone then decides.
MIN_TOXIC_ROWS = 5
THRESHOLD = 0.7
INSULTS = frozenset(w.encode() for w in (
    "idiot idiots stupid moron morons loser losers trash scum pathetic worthless disgusting clown clowns dumb "
    "imbecile fool jerk garbage ugly hate").split())
SECOND_PERSON = frozenset(w.encode() for w in (
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros")
    .split())
NEAR_WORDS = 5
#: Digits and signs that stand in for letters, as in ``1d10t``.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
OBFUSCATED = re.compile(r"\b(?=[\w@$!]*[a-z])(?=[\w@$!]*[0-9@$!])[a-z0-9@$!]{4,12}\b|\b(?:[a-z][.*_-]){3,11}[a-z]\b")
CAPITALS = bytes(range(65, 91))
MARKS = b"!?*#$%&"
FEATURES = ("insults", "learned", "learned_weight", "near_second_person", "obfuscated", "capitals", "marks", "repeats")


class WordWeights(dict):
    """Learned weight per word: that of the word itself or of its beginning; computed once per word."""

    def __init__(self, weights: dict[bytes, float], most: int = 500_000):
        super().__init__()
        self.weights, self.most = weights, most

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = weight = max(self.weights.get(term, 0.0) for term in terms_of(word))
        return weight


def terms_of(word: bytes) -> list[bytes]:
    """The word, and its first bytes as a stem (marked by ``~``) if it is long."""
    return [word, *(word[:n] + b"~" for n in (6, 7) if len(word) > n)]


def text_features(text: bytes | None, weights: WordWeights) -> list[float]:
    """The values of ``FEATURES``; empty and null texts give zeros."""
    words = plain_words(text)
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    learned = [weights[w] for w in words]
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    telling = insults + [i for i, w in enumerate(learned) if w > 0]
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in telling)
    hidden = 0
    if insults or any(c in text for c in (b"@", b"$", b"0", b"1", b"3", b"4", b".", b"*")):
        hidden = sum(re.sub(r"[.*_-]", "", m.translate(LOOKALIKES)).encode() in INSULTS
                     for m in OBFUSCATED.findall(text.decode("utf-8", "replace").lower()))
    return [len(insults) / n, sum(w > 0 for w in learned) / n, sum(learned) / n, near / n, hidden / n,
            (size - len(text.translate(None, CAPITALS))) / size, (size - len(text.translate(None, MARKS))) / size,
            1 - len(set(words)) / n]


@dataclass
class ToxicityModel:
    """A learned word list, trees and their calibration; without trees the insult list alone decides."""

    weights: dict[bytes, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def features(self, text: str) -> Column:
        weights = self.weights

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = WordWeights(weights)
            for batch in batches:
                yield pd.Series([text_features(t, known) for t in batch], index=batch.index)

        return F.pandas_udf(run, "array<double>")(utf8(text))

    def add_score(self, docs: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
        """``docs`` with a score from 0 to 1 in column ``into``, which is replaced if present."""
        kept = [f"`{c}`" for c in docs.columns if c != into]
        packed = docs.select(F.struct(*kept).alias("doc"), self.features(text).alias("values"))
        if self.trees is None:
            scored = packed.withColumn("score", F.least(F.lit(1.0), 50 * F.col("values")[0]))
        else:
            scored = _probability(self.trees, packed)
            scored = self.calibration.transform(scored).withColumn(
                "score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")))
        return scored.select("doc.*", F.col("score").alias(into))


def _probability(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows.withColumn("features", array_to_vector("values")))
    return scored.withColumn("raw_score", vector_to_array("probability")[1])


def fit_toxicity(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from rows of (id, text, 0/1 label); rows without a label or an id are left out.

    The ids only deal the rows into thirds.
    """
    rows = labelled.select(F.pmod(F.xxhash64(doc_id), F.lit(3)).alias("third"), F.col(text).alias("text"),
                           F.col(label).cast("double").alias("label")).where("label in (0, 1)").persist()
    try:
        toxic = {r["third"]: r["n"] for r in rows.groupBy("third").agg(F.sum("label").alias("n")).collect()}
        clean = {r["third"]: r["n"] for r in rows.groupBy("third").agg(F.sum(1 - F.col("label")).alias("n")).collect()}
        model = ToxicityModel(_learn_words(rows.where("third = 0")))
        if min(c.get(t, 0) for c in (toxic, clean) for t in (1, 2)) < MIN_TOXIC_ROWS:
            return model
        values = rows.where("third > 0").select("third", "label", model.features("text").alias("values")).persist()
        trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(
            values.where("third = 1").withColumn("features", array_to_vector("values")))
        calibration = IsotonicRegression(featuresCol="raw_score", predictionCol="calibrated").fit(
            _probability(trees, values.where("third = 2")))
        values.unpersist()
        return ToxicityModel(model.weights, trees, calibration)
    finally:
        rows.unpersist()


def _learn_words(rows: DataFrame) -> dict[bytes, float]:
    """Log odds of the words and stems found clearly more often in toxic texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        texts = [0, 0]
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].astype(int)):
                texts[label] += 1
                found[label].update({t for w in set(plain_words(text)) for t in terms_of(w)})
        found[0][b""], found[1][b""] = texts
        terms = list(found[0].keys() | found[1].keys())
        yield pd.DataFrame({"term": terms, "clean": [found[0][t] for t in terms],
                            "toxic": [found[1][t] for t in terms]})

    counts = (rows.select(utf8("text").alias("text"), "label")
              .mapInPandas(count, "term binary, clean long, toxic long")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).persist())
    total = counts.where(F.col("term") == F.lit(b"")).first()
    if not total or not total["toxic"] or not total["clean"]:
        return {}
    odds = F.log((F.col("toxic") + 0.2) / (total["toxic"] + 1)) - F.log((F.col("clean") + 0.2) / (total["clean"] + 1))
    telling = (counts.where((F.length("term") > 0) & (F.col("toxic") >= 4)).withColumn("odds", odds)
               .where(F.col("odds") > math.log(8)).orderBy(F.desc(F.col("odds") * F.col("toxic")), "term")
               .limit(LEARNED_WORDS).collect())
    counts.unpersist()
    return {bytes(r["term"]): r["odds"] for r in telling}


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents that are not held out."""
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and decision for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_on_tables(docs, read_table(spark, tables_dir, "labels"))
    return model.add_score(docs, into="score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
