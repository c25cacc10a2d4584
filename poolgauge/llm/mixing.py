"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

The rates are those closest, in relative entropy, to taking every document once, among all rates
that give each source its target of words and take no document more than `max_copies` times. They
have the form min(max_copies, exp(tilt * size)), with one tilt per source that minimises the convex
dual. Each Newton step on the dual is one aggregation on the cluster. Long documents move the totals
most, so their rates move furthest from 1.

Rates are then rounded into copies by Pareto order sampling (Rosén, 1997): documents queue for their
fractional copy by a hashed priority, and are served until the source's target is met.

Texts are never shuffled, and a hot source is only ever summed, or sorted in parts of about the
square root of its size. The plan has one row per source, and their number is checked.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from poolgauge.llm.expressions import text_or_empty, words
from poolgauge.llm.steps import left_join_as_struct, release, step
from poolgauge.sources.scratch import StagedResult

MAX_SOURCES = 200_000

# Newton's method stops once every source is within this share of its target.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 200

_MIN_QUEUE_SECTIONS = 64

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document.

    The sources share `budget` times the words of the corpus by `weights`: a mapping in which absent
    sources weigh nothing, or a function from the sources (by code point, null last) to one. Adds
    `size` in words, the `source_size` and `target` of the source, the tilted `rate`, the whole
    number of `copies`, and the words `taken`. A source misses its target by at most half the size
    of its longest document, and reruns agree whatever the partitioning.

    A null source is a source of its own. Null and wordless texts have size 0 and no copies. Rows
    equal in id and text are rounded together, like one longer document. No rows give no rows.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and one copy must be allowed"
        )
    size = F.size(words(text_or_empty())).cast("long")
    draw = xxhash64(lit(seed), "doc_id", "text")
    lots = documents.select("source", size.alias("size"), draw.alias("draw"))
    lots = step(lots.groupBy("source", "size", "draw").agg(count("*").alias("rows")))
    sizes = step(lots.rows.groupBy("source", "size").agg(F.sum("rows").alias("rows")))

    sources = _Sources.of(sizes.rows, weights, budget, max_copies)
    tilts = _solve_tilts(sizes.rows, sources, max_copies)
    cutoffs, fillers = _round_rates(lots, sources, tilts, max_copies)
    release(lots, sizes)

    plan = sources.table(documents, tilt=tilts, cutoff=cutoffs, filler=fillers)
    planned, name = left_join_as_struct(
        documents.withColumn("size", size), plan, {"source": col("source")}
    )
    own, rate = col(name), col("rate")
    served = (_rounding_priority(rate, draw) < own["cutoff"]) | draw.eqNullSafe(
        own["filler"]
    )
    return (
        planned.withColumns(
            {"source_size": own["source_size"], "target": own["target"]}
        )
        .withColumn("rate", _sampling_rate(own["tilt"], max_copies))
        .withColumn("copies", floor(rate) + when(served, 1).otherwise(0))
        .withColumn("taken", col("copies") * col("size"))
        .drop(name)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Each row of `mix_sources` as many times as its `copies` say, numbered from 1 in `copy`."""
    numbers = sequence(lit(1), col("copies"))
    return mixed.withColumn("copy", explode(when(col("copies") > 0, numbers)))


def allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Share `budget` by weight. A share stops at its limit, and the excess goes to the others."""
    shares = np.zeros(len(weights))
    weighted = np.flatnonzero(weights > 0)
    by_limit = weighted[np.argsort(limits[weighted] / weights[weighted], kind="stable")]
    weights_left = np.cumsum(weights[by_limit][::-1])[::-1]
    for source, weight_left in zip(by_limit, weights_left):
        shares[source] = min(limits[source], budget * weights[source] / weight_left)
        budget -= shares[source]
    return shares


@dataclass(frozen=True)
class _Sources:
    """The sources in order, with their words and their targets."""

    names: list[Source]
    sizes: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(
        cls, sizes: DataFrame, weights: Weights, budget: float, max_copies: int
    ) -> "_Sources":
        totals = sizes.groupBy("source").agg(F.sum(col("size") * col("rows")))
        totals = dict(totals.orderBy(asc_nulls_last("source")).head(MAX_SOURCES + 1))
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
            )
        weights = weights(list(totals)) if callable(weights) else weights
        weights = np.array([weights.get(name, 0) for name in totals], float)
        if not np.all(np.isfinite(weights) & (weights >= 0)):
            raise ValueError("weights must be finite and not negative")
        held = np.array(list(totals.values()), np.int64)
        targets = allocate_budget(budget * held.sum(), weights, max_copies * held)
        return cls(list(totals), held, targets)

    def table(self, beside: DataFrame, **columns: Sequence) -> DataFrame:
        """A broadcast row per source, with a value of each of `columns`."""
        own = {
            "source": pa.array(self.names, pa.string()),
            "number": np.arange(len(self.names)),
            "source_size": self.sizes,
            "target": self.targets,
        }
        return broadcast(beside.sparkSession.createDataFrame(pa.table(own | columns)))

    def joined(self, rows: DataFrame, **columns: Sequence) -> DataFrame:
        """`rows` with their source's `number`, its `target` and its value of each of `columns`."""
        both, name = left_join_as_struct(
            rows, self.table(rows, **columns), {"source": col("source")}
        )
        own = (
            col(name)[field].alias(field) for field in ("number", "target", *columns)
        )
        return both.select(*rows.columns, *own)

    def gather(self, rows: DataFrame, *aggregates: Column) -> list[list]:
        """Each aggregate as a list over the sources, with None where `rows` has nothing."""
        found = {
            row[0]: row[1:] for row in rows.groupBy("number").agg(*aggregates).collect()
        }
        values = [
            found.get(number, [None] * len(aggregates))
            for number in range(len(self.names))
        ]
        return [[row[column] for row in values] for column in range(len(aggregates))]


def _solve_tilts(sizes: DataFrame, sources: _Sources, max_copies: int) -> np.ndarray:
    """Minimise the dual. Its gradient is taken minus target, and its Hessian is diagonal."""
    targets = sources.targets
    size = col("size")
    rate = _sampling_rate(col("tilt"), max_copies)
    # Sums of decimals do not depend on the order of their terms, so reruns take the same steps.
    taken = col("rows") * size * rate
    bending = when(rate < max_copies, taken * size).otherwise(0.0)
    sums = [
        F.sum(term.cast("decimal(38, 9)")).cast("double") for term in (taken, bending)
    ]

    tilts = np.where(targets >= max_copies * sources.sizes, np.inf, 0.0)
    tilts[targets <= 0] = -np.inf
    below = np.full(len(tilts), -np.inf)
    above = np.full(len(tilts), np.inf)
    for _ in range(MAX_NEWTON_STEPS):
        gathered = sources.gather(sources.joined(sizes, tilt=tilts), *sums)
        totals, curvature = np.array(gathered, float)
        gradient = totals - targets
        moving = np.isfinite(tilts) & (
            np.abs(gradient) > np.maximum(TOLERANCE * targets, 0.01)
        )
        if not moving.any():
            return tilts
        below = np.where(gradient < 0, tilts, below)
        above = np.where(gradient > 0, tilts, above)
        with np.errstate(divide="ignore", invalid="ignore"):
            newton = tilts - gradient / curvature
            # The limit on copies puts kinks in the gradient. A step beyond a known bound is halved.
            guarded = np.where(
                (below < newton) & (newton < above), newton, (below + above) / 2
            )
        tilts = np.where(moving, guarded, tilts)
    raise ArithmeticError(f"the rates did not settle in {MAX_NEWTON_STEPS} steps")


def _round_rates(
    lots: StagedResult, sources: _Sources, tilts: np.ndarray, max_copies: int
) -> tuple[np.ndarray, pa.Array]:
    """Per source, the priority at which its queue is cut, and the lot that best fills the gap."""
    rate = _sampling_rate(col("tilt"), max_copies)
    length = col("size") * col("rows")
    priority = _rounding_priority(rate, col("draw"))
    section = floor(priority * max(_MIN_QUEUE_SECTIONS, math.isqrt(lots.count)))

    def first_misfit(queue: DataFrame, order: Column) -> np.ndarray:
        """The first place in `order` that exceeds the source's `room`, and the room before it."""
        places = queue.filter(order.isNotNull()).groupBy(
            "number", "room", order.alias("place")
        )
        so_far = F.sum("words").over(Window.partitionBy("number").orderBy("place"))
        misfits = (
            places.agg(F.sum(length).alias("words"))
            .withColumn("left", col("room") - so_far + col("words"))
            .filter("words > left")
        )
        return np.array(sources.gather(misfits, F.min("place"), F.max("left")), float)

    def lots_with(**columns: np.ndarray) -> DataFrame:
        return sources.joined(lots.rows, tilt=tilts, **columns)

    [whole] = sources.gather(lots_with(), F.sum(floor(rate) * length))
    sections, room = first_misfit(
        lots_with(room=sources.targets - np.array(whole, float)), section
    )
    last_section = lots_with(room=room, last=sections).filter(section == col("last"))
    cutoffs, room = first_misfit(last_section, priority)
    cutoffs = np.nan_to_num(cutoffs, nan=np.inf)

    miss = F.abs(length - col("room"))
    waiting = lots_with(room=room, cutoff=cutoffs).filter(priority >= col("cutoff"))
    closest = F.min(struct(miss, "draw"))["draw"]
    [fillers] = sources.gather(waiting.filter(miss < col("room")), closest)
    return cutoffs, pa.array(fillers, pa.int64())


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    tilted = least(exp(tilt * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, tilted).otherwise(0.0)


def _rounding_priority(rate: Column, draw: Column) -> Column:
    """From 0 to 1, and below one half as often as the rate's fraction says. Null without one."""
    fraction = rate - floor(rate)
    uniform = (shiftrightunsigned(draw, 12) + 0.5) / 2**52
    against = uniform * (1 - fraction)
    return when(fraction > 0, against / (against + fraction * (1 - uniform)))
