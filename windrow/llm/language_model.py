"""Score documents by masked pseudo-likelihood under a model trained on the corpus itself."""

import itertools
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    expr,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from windrow.llm.corpus import select_texts
from windrow.llm.kernels.window_network import (
    Lexicon,
    NetworkShape,
    WindowNetwork,
    count_tokens,
)
from windrow.workspace import store

_SCORED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, log_likelihood double, "
    "unlisted array<struct<token: bigint, repeats: bigint>>"
)


class LanguageModel(NamedTuple):
    """A network and a table on shared storage with the count ``n`` of every ``token``."""

    network: WindowNetwork
    counts: DataFrame


def train_language_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    n_listed: int = 1 << 17,
    n_shards: int = 4,
) -> LanguageModel:
    """Count all tokens of the corpus, then train a bidirectional window network on all of them.

    Token counts are exact. The vocabulary shipped with the network holds up to ``n_listed`` of the
    most frequent tokens, but always includes those with dedicated units. The other counts are
    joined in at scoring time, so ``n_listed`` does not affect scores.

    Training runs for one epoch, with documents hash-partitioned into ``n_shards`` shards. For each
    shard, every task trains a copy of the network on its documents, and Spark averages the copies,
    weighted by token count. Only the network and its vocabulary are collected to the driver.

    Duplicate rows count once per occurrence. A corpus with no tokens gives a uniform model. The
    weights depend slightly on how the corpus is partitioned.
    """
    texts = select_texts(documents)
    partial_counts = texts.mapInArrow(
        partial(count_tokens, shape.n_units // 2), "token bigint, ending int, n bigint"
    )
    counts = store(partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("n")))
    network = WindowNetwork.initial(
        shape, _build_lexicon(counts, shape.n_units, n_listed)
    )
    for shard in range(n_shards):
        shard_texts = texts.filter(pmod(xxhash64("doc_id"), lit(n_shards)) == shard)
        deltas = (
            shard_texts.mapInArrow(
                network.train, "n_tokens bigint, change array<float>"
            )
            .select("n_tokens", posexplode("change").alias("place", "change"))
            .groupBy("place")
            .agg(expr("sum(double(change) * n_tokens) / sum(n_tokens) AS change"))
            .toArrow()
        )
        parameters = network.parameters.copy()
        parameters[deltas["place"].to_numpy()] += (
            deltas["change"].to_numpy().astype(np.float32)
        )
        network = network._replace(parameters=parameters)
    return LanguageModel(network, counts)


def score_likelihood(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    ``log_likelihood`` sums the natural log-probability of every token given its left and right
    context. A higher perplexity means a text is less like the corpus. A null, empty or blank text
    has no tokens, log-likelihood 0 and a null perplexity. Duplicate rows are scored separately,
    and identical texts score the same up to rounding. Unseen tokens are given a count of 1.
    """
    scored = select_texts(documents).mapInArrow(model.network.score, _SCORED_SCHEMA)
    # Materialise so that inference runs once and both sides of the join see the same row IDs.
    scored = store(scored.withColumn("row_id", monotonically_increasing_id()))
    # Out-of-vocabulary tokens are rarer than all vocabulary tokens, so none is a hot join key.
    # Counts of 1 are skipped because log(1) = 0.
    log_counts = (
        scored.select("row_id", inline("unlisted"))
        .join(model.counts.filter("n > 1"), "token")
        .groupBy("row_id")
        .agg(F.sum(col("repeats") * log("n")).alias("log_counts"))
    )
    log_likelihood = col("log_likelihood") + coalesce("log_counts", lit(0.0))
    perplexity = exp(-try_divide("log_likelihood", "n_tokens"))
    return (
        scored.join(log_counts, "row_id", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        .withColumn("pseudo_perplexity", perplexity)
    )


def _build_lexicon(counts: DataFrame, n_units: int, n_listed: int) -> Lexicon:
    histogram = counts.groupBy("n").count().orderBy(desc("n")).take(n_listed + 1)
    ranks = itertools.accumulate(n_tokens for _, n_tokens in histogram)
    count_cutoff = next(
        (n for (n, _), rank in zip(histogram, ranks) if rank > n_listed), 0
    )
    vocabulary = counts.filter(col("n") > count_cutoff).toArrow()
    n_dedicated_units = n_units - n_units // 2
    if count_cutoff and vocabulary.num_rows < n_dedicated_units:
        vocabulary = (
            counts.orderBy(desc("n"), "token").limit(n_dedicated_units).toArrow()
        )
    suffix_totals = counts.groupBy("ending").agg(F.sum("n").alias("n"))
    sorted_vocabulary = vocabulary.sort_by(
        [("n", "descending"), ("token", "ascending")]
    )
    return Lexicon.of(sorted_vocabulary, suffix_totals.toArrow(), n_units)
