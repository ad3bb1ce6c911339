"""Mix sources to target weights using temperature sampling.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the original distribution, and 0 makes it uniform. Bisection lowers it from 1
until the weights reach a target entropy or the smallest source reaches its repetition limit.

A source's weight is its share of the token budget. Its documents are hashed into blocks, and each
epoch reads them in a new seeded permutation until the budget is exhausted. Sample counts within a
source therefore differ by at most one, and its budget is met to within half a document.

Tokens are whitespace-delimited words. A null source is treated as a separate source. Texts without
tokens are never sampled. Rows with the same ID and text are sampled together. The result depends on
the seed but not on input partitioning. Sources of equal size get equal weights, texts are never
truncated, and empty input returns no rows. Other columns pass through unless an output column has
the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.llm.documents import unique_column_name
from roomtally.operators.joins import is_broadcastable
from roomtally.operators.ordered import OrderedGroups, running_sum
from roomtally.operators.skew import HotKeys
from roomtally.session import materialize

_BISECTION_STEPS = 50

# Width of a plan row, including the source name, in units of 8-byte keys.
_PLAN_ROW_WIDTH = 16


@dataclass(frozen=True)
class MixConfig:
    """Targets and limits for mixing sources.

    ``target_entropy`` is in bits. If it is unset, ``evenness`` interpolates the target between the
    corpus entropy and the entropy of uniform weights. No source is repeated more than
    ``max_repeats`` times. ``budget`` is the output size as a multiple of the corpus size.
    """

    target_entropy: float | None = None
    evenness: float = 0.75
    max_repeats: float = 4.0
    budget: float = 1.0
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_repeats:
            raise ValueError("budget must be positive and at most max_repeats")


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, recipe: MixConfig
) -> float:
    """Return the exponent for a corpus with ``source_counts[i]`` sources of ``sizes[i]`` tokens."""
    if len(sizes) < 2:
        return 1.0
    shares = sizes / (sizes @ source_counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

    def max_repeats(exponent: float) -> float:
        return recipe.budget * (weights(exponent) / shares).max()

    target = recipe.target_entropy
    if target is None:
        target = entropy(1) + recipe.evenness * (entropy(0) - entropy(1))
    return _bisect_unit_interval(
        lambda e: entropy(e) <= target and max_repeats(e) <= recipe.max_repeats
    )


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per source with its ``tokens``, ``exponent``, ``weight`` and ``budget``.

    Each source is split into ``blocks`` blocks and read in full ``full_epochs`` times. The final,
    partial epoch ends at the sort key ``last_place``, or samples nothing if that is null.
    """
    doc_counts = docs.select("source", _key().alias("key"), _token_count().alias("n"))
    doc_counts = materialize(doc_counts).filter("n > 0")
    totals = materialize(doc_counts.groupBy("source").agg(F.sum("n").alias("tokens")))
    # Safe to collect for any corpus: k distinct source sizes require over k * k / 2 tokens.
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    exponent = choose_exponent(sizes, source_counts, recipe)

    weight = F.pow("tokens", exponent) / float(sizes**exponent @ source_counts or 1)
    budget = F.round(weight * float(recipe.budget * (sizes @ source_counts)))
    max_budget = F.floor(F.col("tokens") * recipe.max_repeats)
    plan = totals.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(budget.cast("bigint"), max_budget),
            "blocks": F.ceil(F.col("tokens") / recipe.block_tokens),
        }
    ).withColumn("full_epochs", F.expr("budget DIV tokens"))
    cutoffs = _find_budget_cutoffs(_join_plan(doc_counts, plan, "plan"), recipe.seed)
    return materialize(
        plan.join(cutoffs, F.expr("source <=> ended"), "left").drop("ended")
    )


def mix_sources(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per sample, with its ``n_tokens``, source ``weight`` and ``epoch``.

    For training, order by ``position`` and then ``rank_in_block``. This keeps blocks contiguous and
    spreads each source evenly from 0 to 1. Sampling does not shuffle the text unless there are too
    many sources to broadcast the plan.
    """
    plan_col = unique_column_name(docs, "plan")
    plan, epoch = F.col(plan_col), F.col("epoch")
    docs_with_plan = _join_plan(
        docs.filter(F.col("text").rlike(r"\S")), plan_mix(docs, recipe), plan_col
    )
    in_partial_epoch = (
        _place(_key(), plan, plan.full_epochs, recipe.seed) <= plan.last_place
    )
    num_samples = plan.full_epochs + F.when(in_partial_epoch, 1).otherwise(0)
    epochs = F.when(num_samples > 0, F.sequence(F.lit(0), num_samples - 1))
    sort_key = _place(_key(), plan, epoch, recipe.seed)
    epoch_fraction = sort_key.block / 2.0**64 + 0.5
    columns = {
        "n_tokens": _token_count(),
        "weight": plan.weight,
        "position": F.least(
            (epoch + epoch_fraction) * plan.tokens / plan.budget, F.lit(1.0)
        ),
        "rank_in_block": sort_key.rank,
    }
    return (
        docs_with_plan.withColumn("epoch", F.explode(epochs))
        .withColumns(columns)
        .drop(plan_col)
    )


def _find_budget_cutoffs(docs_with_plan: DataFrame, seed: int) -> DataFrame:
    """Find where each source's budget runs out: first the block, then the document within it."""
    plan = F.col("plan")
    ranked = docs_with_plan.select(
        "source",
        "n",
        (plan.budget % plan.tokens).alias("rest"),
        _place(F.col("key"), plan, plan.full_epochs, seed).alias("place"),
    ).select("source", "rest", "place.*", "n")
    blocks = materialize(
        ranked.groupBy("source", "rest", "block").agg(F.sum("n").alias("n"))
    )
    running_totals = (
        OrderedGroups.of(blocks, ["source"], ["block"])
        .scan(spent=running_sum("n"))
        .rows()
    )
    last_blocks = running_totals.filter(
        "spent - n < rest AND rest <= spent"
    ).selectExpr(
        "source AS ended", "block AS last_block", "rest - (spent - n) AS unspent"
    )
    candidates = ranked.join(
        last_blocks, F.expr("source <=> ended AND block = last_block")
    )
    candidates = candidates.groupBy("ended", "block", "unspent", "rank").agg(
        F.sum("n").alias("n")
    )
    running_tokens = F.sum("n").over(Window.partitionBy("ended").orderBy("rank"))
    flagged = candidates.withColumn(
        "fits", 2 * running_tokens - F.col("n") <= 2 * F.col("unspent")
    )
    # If no document in the block fits, the rank is null, which sorts first.
    cutoffs = flagged.groupBy("ended", "block").agg(
        F.expr("max(IF(fits, rank, NULL)) AS rank")
    )
    return cutoffs.select("ended", F.struct("block", "rank").alias("last_place"))


def _place(key: Column, plan: Column, epoch: Column, seed: int) -> Column:
    """Return the (block, rank) sort key that permutes a source's documents for an epoch."""
    salt = [F.lit(seed), plan.source, epoch.cast("bigint")]
    return F.struct(
        F.xxhash64(*salt, F.pmod(key, plan.blocks)).alias("block"),
        F.xxhash64(*salt, key).alias("rank"),
    )


def _join_plan(df: DataFrame, plan: DataFrame, plan_col: str) -> DataFrame:
    """Add each row's plan as the struct ``plan_col``, salting hot sources in a shuffle join."""
    plan_struct = F.struct("*").alias(plan_col)
    same_source = F.col("source").eqNullSafe(F.col(plan_col).source)
    if is_broadcastable(plan, plan.count(), _PLAN_ROW_WIDTH):
        return df.join(F.broadcast(plan.select(plan_struct)), same_source)
    hot_keys = HotKeys.of(df, ["source"])
    salt_col = unique_column_name(df, "salt")
    salted_plan = plan.withColumn("salt", hot_keys.every_salt()).select(plan_struct)
    same_salt = F.col(salt_col) == F.col(plan_col).salt
    return (
        df.withColumn(salt_col, hot_keys.salt())
        .join(salted_plan, same_source & same_salt)
        .drop(salt_col)
    )


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _token_count() -> Column:
    return F.regexp_count("text", F.lit(r"\S+")).cast("bigint")


def _bisect_unit_interval(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
