"""Sample a corpus to match target token shares across several dimensions, such as source, language and topic.

Documents are aggregated into cells, one per combination of dimension values. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), adjusts the cells' sampling rates until every marginal meets its target. Each
document is then sampled at its cell's rate. Everything runs in Spark SQL, and only the cell table is iterated on.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, join_skewed_lookup, stored
from shelfspark.functions.literals import collection_literal
from shelfspark.llm.columns import with_column_no_inline, let, unique_column_name
from shelfspark.sources.tables import union_all

log = logging.getLogger(__name__)

TOPICS = 8
# Up to this many cells, raking is faster in a single partition with no shuffles. The rates are the same either way.
SMALL_TABLE_CELLS = 10_000
_SWEEPS_PER_CHECK = 5
_CONTENT_WORD_BYTES = 6


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and size of the sample.

    ``targets`` maps each column to either relative weights by value (unlisted values and null get zero weight) or
    an exponent applied to each value's current token count: 1 preserves the shares, and 0 makes them uniform. The
    sample targets ``token_fraction`` of all tokens, with no document sampled more than ``max_epochs`` times on
    average.
    """

    targets: Mapping[str, Mapping[str, float] | float] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 0.7}
    )
    token_fraction: float = 0.5
    max_epochs: float = 1.0
    tolerance: float = 1e-3
    max_sweeps: int = 50

    def __post_init__(self) -> None:
        if (
            not self.targets
            or min(
                self.token_fraction, self.max_epochs, self.tolerance, self.max_sweeps
            )
            <= 0
        ):
            raise ValueError(
                "a mixture needs targets, and its other settings must be positive"
            )
        for name, target in self.targets.items():
            values = target.values() if isinstance(target, Mapping) else [target]
            if not all(0 <= value < math.inf for value in values):
                raise ValueError(
                    f"the target for {name} must be finite and not negative"
                )


def with_tokens_and_topic(
    docs: DataFrame, text_col: str = "text", topics: int = TOPICS
) -> DataFrame:
    """Add ``n_tokens`` and ``topic`` columns to a corpus that has no token counts or topic labels.

    Tokens are whitespace-separated words. The topic is a zero-based bucket of the MinHash of the longer words, so
    texts with more vocabulary in common are more likely to share a topic. Texts without long words get topic 0,
    and null texts have zero tokens.
    """

    def compute_profile(words: Column) -> Column:
        hashes = F.transform(
            words,
            lambda word: F.when(
                F.octet_length(word) >= _CONTENT_WORD_BYTES, F.xxhash64(word)
            ),
        )
        topic = F.zeroifnull(F.pmod(F.array_min(hashes), F.lit(topics)))
        return F.struct(
            F.size(words).cast("bigint").alias("n_tokens"),
            topic.cast("int").alias("topic"),
        )

    profile_col = unique_column_name(docs, "profile")
    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(r"\S+"), 0)
    output_cols = {name: F.col(profile_col)[name] for name in ("n_tokens", "topic")}
    return (
        with_column_no_inline(docs, profile_col, let(words, compute_profile))
        .withColumns(output_cols)
        .drop(profile_col)
    )


def _cell_key(mixture: MixtureConfig) -> Column:
    """Return a struct of the row's values in all dimensions. Using a struct makes the join key null-safe."""
    return F.struct(
        *[
            F.col(name).cast("string").alias(f"value_{n}")
            for n, name in enumerate(mixture.targets)
        ]
    )


def _dimension_key(dimension: int) -> Column:
    return F.struct(F.col(f"cell.value_{dimension}").alias("value"))


def _with_marginal(
    cells: DataFrame, dimension: int, amount: Column, small: bool
) -> DataFrame:
    """Add ``marginal``: the sum of ``amount`` over all cells with the same value in ``dimension``."""
    if small:
        return cells.withColumn(
            "marginal",
            F.sum(amount).over(Window.partitionBy(_dimension_key(dimension))),
        )
    keyed_cells = stored(
        cells.drop("marginal").withColumn("level", _dimension_key(dimension))
    )
    return join_skewed_lookup(
        keyed_cells,
        keyed_cells.groupBy("level").agg(F.sum(amount).alias("marginal")),
        "level",
    ).drop("level")


def _with_target_tokens(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add one ``goal_<n>`` column per dimension with the target token count for the cell's value."""
    result = cells
    for dimension, target in enumerate(mixture.targets.values()):
        if isinstance(target, Mapping):
            weight = F.zeroifnull(
                collection_literal(dict(target), "map<string, double>")[
                    F.col("level.value")
                ]
            )
        else:
            weight = F.pow("tokens", F.lit(target))
        level_totals = cells.groupBy(_dimension_key(dimension).alias("level")).agg(
            F.sum("tokens").alias("tokens")
        )
        tokens_per_weight = level_totals.agg(
            F.try_divide(F.sum("tokens") * mixture.token_fraction, F.sum(weight))
        ).scalar()
        level_targets = level_totals.select(
            "level", F.zeroifnull(weight * tokens_per_weight).alias(f"goal_{dimension}")
        )
        result = join_skewed_lookup(
            result.withColumn("level", _dimension_key(dimension)),
            level_targets,
            "level",
        ).drop("level")
    return result


def _fit_rates_by_raking(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Fit sampling rates to a materialized ``cell, tokens`` table and return ``cell, rate``."""
    is_small = cells.count() <= SMALL_TABLE_CELLS
    rate = F.least(F.col("weight"), F.lit(float(mixture.max_epochs)))
    state = stored(
        _with_target_tokens(cells, mixture).withColumn(
            "weight", F.lit(float(mixture.token_fraction))
        )
    )
    for _ in range(0, mixture.max_sweeps, _SWEEPS_PER_CHECK):
        state = (state.coalesce(1) if is_small else state).withColumn(
            "earlier_rate", rate
        )
        for _ in range(_SWEEPS_PER_CHECK):
            for dimension in range(len(mixture.targets)):
                factor = F.coalesce(
                    F.try_divide(f"goal_{dimension}", "marginal"), F.lit(1.0)
                )
                max_error = F.greatest(
                    F.abs(factor - 1), F.col("miss") if dimension else F.lit(0.0)
                )
                state = _with_marginal(
                    state, dimension, F.col("tokens") * rate, is_small
                ).withColumns({"weight": F.col("weight") * factor, "miss": max_error})
        state = stored(state)
        max_error, max_rate_change = (
            state.agg(F.max("miss"), F.max(F.abs(rate - F.col("earlier_rate"))))
            .fillna(0)
            .first()
        )
        if max_error <= mixture.tolerance or max_rate_change <= mixture.tolerance**2:
            break
    if max_error > mixture.tolerance:
        log.warning(
            "the corpus can't meet the mixture: a marginal is still off by %.1f%%",
            100 * max_error,
        )
    return state.select("cell", rate.alias("rate"))


def calibrate_sampling_rates(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``sampling_rate`` and the number of ``copies`` sampled at that rate.

    A rate of up to one epoch is a probability. Infeasible targets are approximated as closely as ``max_epochs``
    allows and log a warning; ``build_mixture_report`` shows the outcome. Null is a distinct value in every
    dimension. Rows without a positive token count get rate 0. Sampling hashes ``seed`` and the id, so it is
    deterministic across runs, and rows with the same id (including null) get the same random value.
    """
    has_tokens = F.col(tokens_col) > 0
    cells = (
        docs.filter(has_tokens)
        .groupBy(_cell_key(mixture).alias("cell"))
        .agg(F.sum(tokens_col).alias("tokens"))
    )
    cell_col = unique_column_name(docs, "cell")
    rate_col = unique_column_name(docs, "rate")
    rates = broadcast_if_small(
        _fit_rates_by_raking(stored(cells), mixture).toDF(cell_col, rate_col)
    )
    rate = F.when(has_tokens, F.col(rate_col)).otherwise(0.0)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / float(
        1 << 53
    )
    return (
        docs.withColumn(cell_col, _cell_key(mixture))
        .join(rates, cell_col, "left")
        .withColumns(
            {"sampling_rate": rate, "copies": F.ceil(rate - uniform_hash).cast("int")}
        )
        .drop(cell_col, rate_col)
    )


def draw_sample(calibrated: DataFrame) -> DataFrame:
    """Explode each calibrated row into ``copies`` rows, numbered from 1 in ``epoch``."""
    epochs = F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    return calibrated.withColumn("epoch", epochs).drop("copies")


def build_mixture_report(
    calibrated: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Return ``available``, ``target``, ``expected`` and ``drawn`` token counts per ``dimension`` and ``value``."""
    tokens = F.col(tokens_col)
    cells = (
        calibrated.filter(tokens > 0)
        .groupBy(_cell_key(mixture).alias("cell"))
        .agg(
            F.sum(tokens).alias("tokens"),
            F.sum(tokens * F.col("sampling_rate")).alias("expected"),
            F.sum(tokens * F.col("copies")).alias("drawn"),
        )
    )
    cells_with_targets = _with_target_tokens(stored(cells), mixture)
    return union_all(
        cells_with_targets.groupBy(
            F.lit(name).alias("dimension"),
            F.col(f"cell.value_{dimension}").alias("value"),
        ).agg(
            F.sum("tokens").alias("available"),
            F.max(f"goal_{dimension}").alias("target"),
            F.sum("expected").alias("expected"),
            F.sum("drawn").alias("drawn"),
        )
        for dimension, name in enumerate(mixture.targets)
    )
