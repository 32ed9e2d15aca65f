"""Mix documents so that the expected tokens of each domain meet a target.

A classifier trained on labelled documents gives every document its probabilities
of belonging to each domain, so a document counts for several domains at once.
The fit then looks for a rate per document: how often it should be seen.  It
minimises the squared distance between the domains' expected token totals and
their targets by projected gradient steps from rate 1, scaled by the totals'
joint second moments, and no rate falls below 0.

A step needs only the domains' totals at the present rates: one aggregation over
(tokens, probabilities) per document, a few numbers to the driver, and no state,
because a document's rate follows from its probabilities and the steps so far.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.llm.text import read_table, words
from martsmith.operators.joins import checked_broadcast
from martsmith.session import written

DOMAINS = ("good", "poor", "toxic")

# Target weights of the domains among all tokens.
TARGETS = {"good": 0.86, "poor": 0.1, "toxic": 0.04}

# The classifier is fitted on at most this many labelled documents, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
FEATURES = 1 << 15

STEPS = 40
CLOSE = 1e-4

# The fit sends a partial sum per partition in each of its rounds, so its bounded rows are kept in few.
FIT_PARTITIONS = 4

# The least part that documents at a bound have in the scale of a step.
LEAST_CARE = 0.05


def _features(text: str) -> Column:
    """Letter runs and single signs, A-Z in lower case; long words don't hide the signs behind them."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]"), F.lit(0))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, label) from quality and toxic marks; rows without a mark are left out."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    marked = labels.filter("doc_id is not null and quality is not null and toxic is not null")
    return marked.select("doc_id", domain.cast("double").alias("label"))


def fit_domains(docs: DataFrame, domains: DataFrame, rows: int = TRAINING_ROWS):
    """(model, labels): a classifier fitted on the documents that ``domains`` (doc_id, label) marks, and the labels it tells apart.

    With fewer than two labels there is nothing to fit, and the model is None.
    """
    drawn = domains.orderBy(F.xxhash64("doc_id", F.lit("training")), "doc_id").limit(rows)
    marked = docs.select("doc_id", "text").join(checked_broadcast(drawn), "doc_id")
    training = written(marked.select("label", _features("text").alias("parts")), "mixing_training")
    labels = sorted(int(r.label) for r in training.select("label").distinct().collect())
    if len(labels) < 2:
        return None, labels
    training = training.coalesce(FIT_PARTITIONS)
    weights = Pipeline(
        stages=[HashingTF(numFeatures=FEATURES, inputCol="parts", outputCol="counts"), IDF(minDocFreq=4, inputCol="counts", outputCol="weighted")]
    ).fit(training)
    # In each of its rounds the fit holds dozens of vectors as long as there are features, so those that weigh nothing are left out.
    used = VarianceThresholdSelector(featuresCol="weighted", outputCol="used").fit(weights.transform(training))
    some = bool(used.selectedFeatures)
    stages = [
        *weights.stages,
        *([used] if some else []),
        Normalizer(inputCol="used" if some else "weighted", outputCol="features"),
        # The penalty keeps the few parts that tell domains apart; most words are rare.
        LogisticRegression(family="multinomial", maxIter=60, regParam=0.01, elasticNetParam=1.0),
    ]
    place = F.array_position(F.array(*map(F.lit, labels)), F.col("label").cast("int")) - 1
    return Pipeline(stages=stages).fit(training.withColumn("label", place.cast("double"))), labels


def domain_shares(docs: DataFrame, model, labels: list[int]) -> DataFrame:
    """(doc_id, n_tokens, shares): each document's words and its probability of each domain.

    Domains without labels have none.  With one label, all documents are of its domain; without any,
    they belong to all domains alike.
    """
    parts = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_tokens"), _features("text").alias("parts"))
    if model is None:
        known = labels or range(len(DOMAINS))
        shares = F.array(*(F.lit(1 / len(known) if k in known else 0.0) for k in range(len(DOMAINS))))
        return parts.select("doc_id", "n_tokens", shares.alias("shares"))
    found = model.transform(parts).select("doc_id", "n_tokens", vector_to_array("probability").alias("found"))
    shares = F.array(*(F.col("found")[labels.index(k)] if k in labels else F.lit(0.0) for k in range(len(DOMAINS))))
    return found.select("doc_id", "n_tokens", shares.alias("shares"))


def _rate(shares: Column, steps: list[np.ndarray], most: float) -> Column:
    taken = F.array(*(F.array(*map(F.lit, map(float, s))) for s in steps)).cast("array<array<double>>")
    dot = lambda s: F.aggregate(F.zip_with(shares, s, lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)
    return F.aggregate(taken, F.lit(1.0), lambda r, s: F.least(F.lit(most), F.greatest(F.lit(0.0), r - dot(s))))


def fit_rates(shared: DataFrame, targets: dict[int, float], most: float = float("inf")) -> DataFrame:
    """``shared`` with ``rate``, so that the sums of rate * n_tokens * shares[k] come to ``targets[k]``.

    Rates lie between 0 and ``most``.  Where no rates reach the targets, they come as close as the steps do.
    """
    n = len(targets)
    share = [F.col("shares")[k] for k in range(n)]
    weighted = lambda a, b: F.coalesce(F.sum(F.col("n_tokens") * a * b), F.lit(0.0))
    wanted, steps = np.array([targets[k] for k in range(n)]), []
    everywhere = np.array(shared.select(*(weighted(a, b) for a in share for b in share)).first(), float).reshape(n, n)
    scale = np.linalg.pinv(everywhere)
    care, closest = LEAST_CARE, None
    for _ in range(STEPS):
        rate = F.col("rate")
        free = F.when((rate > 0) & (rate < most), 1.0).otherwise(0.0)
        sums = [*(weighted(rate, s) for s in share), *(weighted(free * a, b) for a in share for b in share)]
        found = np.array(shared.withColumn("rate", _rate(F.col("shares"), steps, most)).select(*sums).first(), float)
        over, moments = found[:n] - wanted, found[n:].reshape(n, n)
        if np.abs(over).max() <= CLOSE * max(1.0, wanted.sum()):
            break
        distance = over @ scale @ over
        if closest is None or distance < closest[0] * (1 - CLOSE):
            closest, care = (distance, over, moments), max(LEAST_CARE, care / 2)
        else:  # The last step went too far: take a shorter one from where it began.
            steps.pop()
            if care == 1:
                break
            care = min(1.0, care * 4)
        _, over, moments = closest
        # Documents at a bound don't answer to a step, so the others must do more.  With all
        # documents in the scale (care 1), a step can't lead further away.
        steps.append(np.linalg.pinv((1 - care) * moments + care * everywhere) @ over)
    else:
        steps.pop()  # nobody measured where it leads
    return shared.withColumn("rate", _rate(F.col("shares"), steps, most))


def document_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The domain shares of ``docs``, by a classifier fitted on the folder's labelled documents."""
    labels = labelled_domains(read_table(spark, folder, "labels"))
    model, known = fit_domains(read_table(spark, folder, "documents"), labels)
    return written(domain_shares(docs, model, known), "mixing_shares")


def domain_totals(shared: DataFrame) -> list[float]:
    """Expected tokens of each domain with every document seen once."""
    sums = (F.coalesce(F.sum(F.col("n_tokens") * F.col("shares")[k]), F.lit(0.0)) for k in range(len(DOMAINS)))
    return list(shared.select(*sums).first())


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain shares and the rate at which it meets the target weights.

    Null and empty texts have no tokens; their rate is that of their shares.  Rows that repeat a
    doc_id have a rate each.
    """
    shared = document_shares(spark, read_table(spark, folder, "documents"), folder)
    total = sum(domain_totals(shared))
    rated = fit_rates(shared, {k: TARGETS[name] * total for k, name in enumerate(DOMAINS)})
    shares = (F.col("shares")[k].alias(f"p_{name}") for k, name in enumerate(DOMAINS))
    return rated.select("doc_id", "n_tokens", *shares, "rate")
