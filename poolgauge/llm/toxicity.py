"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Shards of labelled texts are fitted in parallel and their weights averaged (McDonald et al., 2009).
The L1 penalty keeps the weights sparse, so the model is broadcast and scoring needs no shuffle.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, octet_length, pmod, xxhash64

from poolgauge.functions import ColumnOrName
from poolgauge.llm.arrays import Ragged, iter_slices
from poolgauge.llm.ftrl import Ftrl, sigmoid
from poolgauge.llm.shingles import GOLDEN_RATIO_64, SLICE_BYTES, Words
from poolgauge.llm.steps import with_join_hint, step
from poolgauge.llm.workers import map_column_scalar, map_groups

# Features are unigrams, word pairs at these distances (bigrams and skip-grams), and word prefixes
# of these lengths, which let the inflected forms of a word share weights.
PAIR_DISTANCES = (1, 2, 3)
STEM_BYTES = (4, 5, 6)

# Each feature type has its own range of 2^28 hash slots. The intercept uses the slot after them.
_SLOT_BITS = 28
_INTERCEPT = (1 + len(PAIR_DISTANCES) + len(STEM_BYTES)) << _SLOT_BITS

MAX_EXAMPLES = 200_000
MAX_WEIGHTS = 200_000

# Target size of one training task, in examples and in bytes of text.
SHARD_EXAMPLES = 5_000
SHARD_BYTES = 20 << 20

# Treat punctuation as a word delimiter, so that "idiot!!" counts as "idiot".
_WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

_PREFILTER_SLOTS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the non-zero `weights` and their feature `slots`, sorted by slot."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "ToxicityModel":
        """Load a model from the `slot` and `weight` columns of `rows`, as produced by `to_rows`."""
        table = rows.toArrow().sort_by("slot")
        slots = table["slot"].to_numpy()
        weights = table["weight"].to_numpy()
        is_feature = slots != _INTERCEPT
        return cls(
            slots[is_feature], weights[is_feature], float(weights[~is_feature].sum())
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Return the model as a small DataFrame that can be saved for scoring later crawls."""
        slots = np.append(self.slots, np.int32(_INTERCEPT))
        weights = np.append(self.weights, self.intercept)
        return spark.createDataFrame(pa.table({"slot": slots, "weight": weights}))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic, using the full text as the only input.

        Null, empty and wordless texts get the intercept's probability. Features are binary
        (present or absent), so identical texts score the same and repetition has little effect.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_toxicity(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.score_batch(texts)

        return map_column_scalar(text, score_toxicity, "double")

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of texts."""
        # Most features have no weight, so prefilter on their low bits before the binary search.
        prefilter = np.zeros(_PREFILTER_SLOTS, bool)
        prefilter[self.slots & (_PREFILTER_SLOTS - 1)] = True
        logits = [np.zeros(0)]
        for chunk in iter_slices(texts, SLICE_BYTES):
            features = hashed_features(chunk)
            features = features.keep(
                prefilter[features.values & (_PREFILTER_SLOTS - 1)]
            ).as_sets()
            indices = self.slots.searchsorted(features.values).clip(
                max=len(self.slots) - 1
            )
            weights = self.weights[indices] * (self.slots[indices] == features.values)
            logits.append(np.bincount(features.row_numbers, weights, len(features)))
        return pa.array(sigmoid(np.concatenate(logits) + self.intercept))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    max_weights: int = MAX_WEIGHTS,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_examples` ids are sampled by hash, and the `max_weights` weights of largest
    magnitude are kept. Labels with a null id or any other value are ignored, and multiple labels
    for one id are averaged. Null text is treated as empty. With no examples, every score is 0.5.
    Training is deterministic.
    """
    label_step = step(
        labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("toxic").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    with label_step as sampled_labels:
        examples = documents.select("doc_id", "text").join(
            with_join_hint(sampled_labels, label_step.count), "doc_id"
        )
        num_examples, total_bytes = examples.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        num_shards = math.ceil(
            max(1, num_examples / SHARD_EXAMPLES, (total_bytes or 0) / SHARD_BYTES)
        )
        sharded_examples = (
            examples.select("text", "label", xxhash64("text", "doc_id").alias("draw"))
            .withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
            .repartitionById(num_shards, "shard")
        )
        fit_fn = partial(_fit_shard, learner=learner)
        shard_weights = map_groups(
            sharded_examples, ["shard"], fit_fn, "slot int, weight double"
        )
        # Sum as decimals so the result does not depend on the order in which the shards finish.
        mean_weight = (
            F.sum(col("weight").cast("decimal(28, 12)")).cast("double") / num_shards
        )
        averaged_weights = shard_weights.groupBy("slot").agg(
            mean_weight.alias("weight")
        )
        sort_keys = [col("slot") != _INTERCEPT, F.abs("weight").desc(), "slot"]
        return ToxicityModel.from_rows(
            averaged_weights.orderBy(*sort_keys).limit(max_weights)
        )


def hashed_features(texts: pa.Array) -> Ragged:
    """Return the hash slots of each text's n-grams, skip-grams and stems, including duplicates."""
    words = Words(pc.utf8_lower(texts), _WORD_BYTE_MASK)
    hashes = words.hashes()
    words_remaining = np.repeat(
        words.offsets[1:] - 1, np.diff(words.offsets)
    ) - np.arange(len(hashes))

    def hash_pairs(distance: int) -> np.ndarray:
        # A pair that would run past the end of its text is hashed from its first word only.
        return hashes * GOLDEN_RATIO_64 + np.roll(hashes, -distance) * (
            words_remaining >= distance
        )

    hashes_by_type = [
        hashes,
        *map(hash_pairs, PAIR_DISTANCES),
        *map(words.stem_hashes, STEM_BYTES),
    ]
    slots = np.empty((len(hashes), len(hashes_by_type)), np.int32)
    for feature_type, feature_hashes in enumerate(hashes_by_type):
        slots[:, feature_type] = feature_type << _SLOT_BITS | feature_hashes >> (
            64 - _SLOT_BITS
        )
    return Ragged(slots.ravel(), words.offsets * len(hashes_by_type))


def _fit_shard(shard: pa.Table, learner: Ftrl) -> pa.Table:
    shard = shard.sort_by("draw")
    text_chunks = iter_slices(shard["text"].combine_chunks(), SLICE_BYTES)
    feature_chunks = [hashed_features(chunk).as_sets() for chunk in text_chunks]

    # Skip features seen in only one example, since they cannot overcome the usual L1 penalty.
    all_slots = np.concatenate([chunk.values for chunk in feature_chunks])
    all_slots.sort()
    slots = np.append(
        np.unique(all_slots[1:][all_slots[1:] == all_slots[:-1]]), np.int32(_INTERCEPT)
    )
    slot_index = pd.Index(slots)
    examples = []
    for chunk in feature_chunks:
        indices = slot_index.get_indexer(chunk.values)
        rows = Ragged(indices, chunk.offsets).keep(indices >= 0)
        examples += [np.append(row, len(slots) - 1) for row in rows]

    weights = learner.fit(examples, shard["label"].to_numpy(), len(slots))
    return pa.table({"slot": slots[weights != 0], "weight": weights[weights != 0]})
