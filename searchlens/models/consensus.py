"""Estimate document relevance from several judge runs by expectation maximization (Dawid and Skene, 1979).

Documents with the same votes always have the same probability, so EM iterates over the distinct vote patterns and
their counts. Each iteration is one aggregation that returns two rows per run.
"""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from searchlens.functions.stats import array_sum
from searchlens.operators.labels import PAIR_KEYS
from searchlens.sources.scratch import materialize

_PATTERNS_PER_TASK = 100_000
# Key of a pseudo-vote added to every document; its weight is the prior log-odds.
_PRIOR = "prior"


def _count_yes_votes() -> Column:
    return F.size(F.filter("votes", lambda vote: vote.picked))


def _vote_keys() -> Column:
    return F.array_append(F.transform("votes", lambda vote: F.to_json(vote)), _PRIOR)


def _vote_log_odds(expected_counts: list[Row]) -> dict[str, float]:
    """Compute each vote's contribution to the relevance log-odds from its expected relevant and irrelevant counts."""
    relevant, irrelevant = Counter(), Counter()
    for row in expected_counts:
        relevant[row.run] += row.relevant
        irrelevant[row.run] += row.irrelevant
    weights = {}
    for row in expected_counts:
        normalizer = (
            1.0
            if row.vote == _PRIOR
            else (2 + irrelevant[row.run]) / (2 + relevant[row.run])
        )
        weights[row.vote] = math.log(
            (1 + row.relevant) / (1 + row.irrelevant) * normalizer
        )
    return weights


def estimate_consensus(doc_votes: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Return each document's vote counts and relevance ``probability``, weighting runs by estimated reliability.

    Initializes from the share of yes votes, and applies add-one smoothing to the prior and each run's two error rates.
    """
    doc_votes = materialize(doc_votes)
    patterns = doc_votes.groupBy("votes").count().withColumn("names", _vote_keys())
    exploded_votes = F.inline(F.arrays_zip("names", "votes.run")).alias("vote", "run")
    patterns = materialize(patterns.select("*", exploded_votes))
    patterns = patterns.coalesce(patterns.count() // _PATTERNS_PER_TASK + 1)

    log_odds = array_sum(F.transform("names", lambda key: F.col("weights")[key]))
    posterior = 1 / (1 + F.exp(-log_odds))
    count, p = F.col("count"), F.col("probability")
    expected_aggs = [
        F.sum(count * p).alias("relevant"),
        F.sum(count * (1 - p)).alias("irrelevant"),
    ]

    def with_probability(df: DataFrame, weights: dict[str, float] | None) -> DataFrame:
        if weights is None:
            return df.withColumn("probability", _count_yes_votes() / F.size("votes"))
        weighted = df.withColumn(
            "weights", F.from_json(F.lit(json.dumps(weights)), "map<string, double>")
        )
        return weighted.withColumn("probability", posterior)

    weights = None
    for _ in range(n_iterations):
        weights = _vote_log_odds(
            with_probability(patterns, weights)
            .groupBy("vote", "run")
            .agg(*expected_aggs)
            .collect()
        )
    vote_counts = [
        F.size("votes").cast("long").alias("n_votes"),
        _count_yes_votes().cast("long").alias("n_yes"),
    ]
    return with_probability(
        doc_votes.withColumn("names", _vote_keys()), weights
    ).select(*PAIR_KEYS, *vote_counts, "probability")
