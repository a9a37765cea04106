"""Scoring whole documents with a recurrent language model that is trained on the corpus itself.

The probability of a token is that of its unit, which the network predicts from all that came
before, times the token's share of the unit's count. So the network is small, while the vocabulary
is that of the whole corpus and stays a distributed table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm import arrays
from cohortline.llm.corpus import clean_text
from cohortline.llm.gru import Gru
from cohortline.llm.learning import Adam
from cohortline.llm.lexicon import (
    END_TOKEN,
    SMOOTHING,
    NUM_SPELLING_BUCKETS,
    Lexicon,
    tokens_of,
    unpack_units,
)
from cohortline.llm.workers import (
    BATCH_BYTES,
    make_batched_udf,
    share,
    distribute_package,
)
from cohortline.operators.columns import column
from cohortline.sources.storage import materialise

# Long texts need many time steps, whose cost is amortised over all sequences in a batch.
_UNIT_BYTES = 8 << 20
_WEIGHT_SCALE = 1 << 32
# With more shards than this, a task trains several shards sequentially.
_MAX_TASKS = 100_000
_ENCODED_SCHEMA = "struct<units binary, n_tokens long, known long, log_counts double, rare array<long>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        units: the size of the network's vocabulary, which is grouped into ``classes`` output classes.
        window: the number of time steps for truncated backpropagation.
        phases: the number of averaging rounds per epoch. Each splits a subset of the texts into
            shards of about ``shard_tokens``, trains one model replica per shard, and averages the
            replicas. The phases of one epoch read every training token once.
        common_words: the maximum number of word counts to broadcast; the others are joined. Above
            half of ``units``, it does not affect the result.
    """

    hidden: int = 16
    units: int = 1024
    classes: int = 32
    window: int = 16
    epochs: int = 1
    phases: int = 4
    shard_tokens: int = 1 << 20
    rate: float = 0.02
    common_words: int = 1 << 18


def _count_token_frequencies(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = arrays.batch_slices(batch["text"], BATCH_BYTES)
            tokens = np.concatenate(
                [tokens_of(batch["text"][chunk])[0] for chunk in slices]
            )
            yield pa.record_batch(
                list(np.unique_counts(tokens)), names=["token", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _lexicon(counts: DataFrame, config: TrainingConfig) -> Lexicon:
    """Build the lexicon from as many of the top frequency bins as fit in ``common_words``."""
    freq_bin = F.floor(8 * F.log2("count"))
    is_end = F.col("token") == END_TOKEN
    bin_sizes = sorted(
        counts.where(~is_end).groupBy(freq_bin).count().collect(), reverse=True
    )
    within_limit = np.cumsum([size for _, size in bin_sizes]) <= config.common_words
    top_bins = [
        bin_id
        for (bin_id, _), fits in zip(bin_sizes, within_limit, strict=True)
        if fits
    ]
    common = counts.where(is_end | freq_bin.isin(top_bins)).withColumn("is_end", is_end)
    sort_keys = [
        ("is_end", "descending"),
        ("count", "descending"),
        ("token", "ascending"),
    ]
    table = common.toArrow().sort_by(sort_keys) or pa.table(
        {"token": [END_TOKEN], "count": [0]}
    )
    return Lexicon.of(
        table["token"].to_numpy(), table["count"].to_numpy(), config.units
    )


def _aggregate_by_spelling(counts: DataFrame) -> np.ndarray:
    """Return the total and distinct training token counts for each spelling bucket."""
    aggregated = counts.groupBy(F.pmod("token", NUM_SPELLING_BUCKETS)).agg(
        F.sum("count"), F.count("*")
    )
    totals = np.zeros((2, NUM_SPELLING_BUCKETS), np.int64)
    for bucket, *bucket_counts in aggregated.collect():
        totals[:, bucket] = bucket_counts
    return totals


def _train_and_average_shards(
    texts: DataFrame, network: Gru, window: int, learning_rate: float
) -> Gru:
    """Train one model replica per shard and average the replicas, weighted by token count."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(_iter_shard_batches(batches), itemgetter(0)):
            replica = network.with_weights(network.flattened())
            optimiser, num_tokens = Adam(replica.weights), 0
            for _, units in shard_batches:
                replica.learn(units, optimiser, window, learning_rate)
                num_tokens += len(units)
            weights = np.rint(
                replica.flattened().astype(np.float64) * _WEIGHT_SCALE
            ).astype(np.int64)
            columns = [
                np.arange(len(weights)),
                weights,
                np.full(len(weights), num_tokens),
            ]
            yield pa.record_batch(columns, names=["position", "weight", "tokens"])

    ordered = texts.sortWithinPartitions("shard", "lot").select("shard", "units")
    replica_weights = ordered.mapInArrow(
        train_shards, "position long, weight long, tokens long"
    )
    # Fixed-point weights make the sum independent of aggregation order.
    weighted_sum = F.sum(F.col("weight").cast("decimal(18)") * F.col("tokens")).cast(
        "double"
    )
    mean = (
        (weighted_sum / F.sum("tokens") / _WEIGHT_SCALE).cast("float").alias("weight")
    )
    averaged = (
        replica_weights.groupBy("position")
        .agg(mean)
        .toArrow()
        .sort_by("position")["weight"]
    )
    return network.with_weights(averaged.to_numpy()) if len(averaged) else network


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shard, units)`` batches of whole texts, independent of Spark's batch boundaries."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        buffer = bytearray()
        for _, units in shard_rows:
            if len(buffer) >= _UNIT_BYTES:
                yield shard, unpack_units(pa.array([buffer]))[0]
                buffer = bytearray()
            buffer += units
        yield shard, unpack_units(pa.array([buffer]))[0]


def _trained(
    texts: DataFrame, num_tokens: int, unit_masses: np.ndarray, config: TrainingConfig
) -> Gru:
    """Train the network. A text's ``lot`` hash, not its partition, sets its phase, shard and order."""
    network = Gru.untrained(unit_masses, config.hidden, config.classes)
    num_phases = config.epochs * config.phases
    num_shards = max(1, round(num_tokens / config.phases / config.shard_tokens))
    num_tasks = min(num_shards, _MAX_TASKS)
    for phase in range(num_phases):
        phase_texts = texts.where(F.pmod("lot", config.phases) == phase % config.phases)
        shard = F.pmod(F.xxhash64("lot", F.lit(phase)), num_shards).cast("int")
        sharded = phase_texts.select(
            shard.alias("shard"), "lot", "units"
        ).repartitionById(num_tasks, "shard")
        learning_rate = config.rate * (1 - phase / num_phases)
        network = _train_and_average_shards(
            sharded, network, config.window, learning_rate
        )
    return network


def _aggregate_rare_tokens(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """For each row, count the rare tokens seen in training and sum their log counts."""
    matched = encoded.select("row", F.explode("rare").alias("token")).join(
        counts, "token"
    )
    log_counts = F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare_log_counts")
    return matched.groupBy("row").agg(F.count("*").alias("rare_known"), log_counts)


def score_with_language_model(
    docs: DataFrame,
    train_filter: Column,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on every token of the rows matching ``train_filter``, and score all rows.

    A null or empty text contains only the end token. Duplicate rows and rows with null ids are
    treated as ordinary documents. Without training rows the network stays untrained and every count
    is 0. The model is independent of row order and partitioning. Texts are never truncated, and
    scoring uses about 20 bytes of worker memory per input byte. Tokens within a text are processed
    sequentially, so a very long text is about 20x slower than the same tokens in short texts.

    Returns:
        ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
        ``train_tokens``; ``base_score``, the log10 probability under a smoothed unigram model; and
        ``score``, the model's log10 probability of the whole text.
    """
    spark, num_units = docs.sparkSession, config.units
    if not 2 <= num_units <= 1 << 16:
        raise ValueError("the model must have from 2 to 65,536 units")
    distribute_package(spark)
    texts = docs.select(
        column(id_col).alias("doc_id"),
        train_filter.alias("trains"),
        clean_text(text_col).alias("text"),
    )
    counts = materialise(_count_token_frequencies(texts.where("trains")))
    lexicon = share(spark, _lexicon(counts, config))
    token_counts, distinct_counts = _aggregate_by_spelling(counts)
    unit_masses = lexicon.value.unit_masses(token_counts, distinct_counts)

    encode_udf = make_batched_udf(
        spark, lambda batch: lexicon.value.encode(batch), _ENCODED_SCHEMA
    )
    # Materialise the row ids so that a task retry cannot assign them differently.
    with_row_ids = texts.withColumn("encoded", encode_udf("text")).select(
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64("doc_id", "text").alias("lot"),
        "doc_id",
        "trains",
        "encoded.*",
    )
    encoded = materialise(with_row_ids)
    network = _trained(
        encoded.where("trains"), int(token_counts.sum()), unit_masses, config
    )

    def score_units(batch: pa.Array) -> pa.Array:
        units, offsets = unpack_units(batch)
        log_masses = arrays.row_sums(np.log10(unit_masses)[units], offsets)
        return pa.array(network.log_likelihoods(units, offsets) - log_masses)

    unit_score = make_batched_udf(spark, score_units, "double", _UNIT_BYTES)("units")
    scored = encoded.withColumns({"unit_score": unit_score, "rare": F.size("rare")})
    rare_known = F.zeroifnull("rare_known")
    unseen_log_counts = (F.col("rare") - rare_known) * math.log10(SMOOTHING)
    log_counts = (
        F.col("log_counts") + F.zeroifnull("rare_log_counts") + unseen_log_counts
    )
    log_total = math.log10(token_counts.sum() + SMOOTHING * (distinct_counts.sum() + 1))
    return scored.join(_aggregate_rare_tokens(encoded, counts), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + rare_known).alias("n_known"),
        F.lit(int(token_counts.sum())).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("unit_score")).alias("score"),
    )
