"""Weighted source mixing that samples whole documents to meet exact token budgets.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder,
documents are counted by exact length, a bounded knapsack sets a quota per length, and a seeded
ordering selects the documents. Only a source's counts, never its documents, go to a single task.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from lapledger.functions.columns import lookup, sum_or_zero
from lapledger.llm.frames import (
    with_global_position,
    store,
    make_unique_column_name,
    with_fields,
    working_tables,
)
from lapledger.llm.knapsack import fit_budget
from lapledger.operators.joins import join_on
from lapledger.sources.scratch import Materializer

Weights = Mapping[str | None, float] | Sequence[float]

# Documents of the same source and length are ranked in 2 ** 10 buckets, keyed by the top hash bits.
_BUCKET_BITS = 10
_BUCKET_KEY = ("source", "size", "lot")


def mix_sources(
    docs: DataFrame,
    size: Column | str,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    knapsack_budget: int = 1 << 16,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. ``size`` is its token count.

    ``weights`` maps each ``source`` to a weight, defaulting to 0. A sequence is assigned
    round-robin to the sources in code-point order, nulls last. The fraction ``total_share`` of all
    tokens is allocated by weight. Each target is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed by weight until no target exceeds its cap.

    Returns every row with ``size, source_size, target, copies`` and ``taken`` (size times copies),
    replacing existing columns with those names. A null source is treated as a separate source. A
    null or negative size is treated as 0 and yields no copies. Duplicate rows and null ids are
    handled like any other, and ties are broken by the other columns, so reruns are deterministic.
    Documents are never truncated; if a target cannot be met exactly, the nearest total is used.
    """
    size = greatest(size, lit(0)).cast("long")
    sample_hash = xxhash64(lit(seed), "doc_id")
    bucket_exprs = [
        _source_key(col("source")),
        size,
        shiftright(sample_hash, 64 - _BUCKET_BITS),
    ]
    with working_tables(docs.sparkSession) as save:
        buckets = save(
            docs.select(*bucket_exprs)
            .toDF(*_BUCKET_KEY)
            .groupBy(*_BUCKET_KEY)
            .agg(count("*").alias("n"))
        )
        sources = buckets.groupBy("source").agg(
            F.sum(expr("size * n")).alias("source_size")
        )
        sources = save(_with_weights(sources, weights, save))
        targets = _with_targets(sources, total_share, max_epochs)
        plan = store(_plan_bucket_sampling(buckets, targets, seed, knapsack_budget))

    *join_keys, plan_col = (
        make_unique_column_name(docs, f"_{name}") for name in (*_BUCKET_KEY, "plan")
    )
    joined_df = docs.withColumns(dict(zip(join_keys, bucket_exprs))).join(
        plan.toDF(*join_keys, plan_col), join_keys
    )
    size, plan = col(join_keys[1]), col(plan_col)
    tiebreaker = xxhash64(to_json(struct(docs["*"])))
    is_sampled = (
        row_number().over(
            Window.partitionBy(*join_keys).orderBy(sample_hash, tiebreaker)
        )
        <= plan.picks
    )
    allocation = struct(
        size.alias("size"),
        plan.source_size.alias("source_size"),
        plan.target.alias("target"),
        when(size > 0, plan.epochs + is_sampled.cast("long"))
        .otherwise(0)
        .alias("copies"),
    )
    mixed_df = with_fields(joined_df, allocation).drop(*join_keys, plan_col)
    return mixed_df.withColumn("taken", expr("size * copies"))


def repeat_rows(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    copy_col = make_unique_column_name(mixed_df, "_copy")
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return mixed_df.withColumn(copy_col, repeats).drop(copy_col)


def _source_key(source: Column) -> Column:
    """Build a non-null string key that sorts sources by code point, nulls last."""
    return coalesce(concat(lit("="), source.cast("string")), lit("~"))


def _with_weights(
    sources: DataFrame, weights: Weights, save: Materializer
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        weights_by_key = {
            "~" if name is None else f"={name}": float(w) for name, w in weights.items()
        }
        return sources.withColumn("weight", lookup("source", weights_by_key, 0))
    weight = get(
        lit([float(w) for w in values]), (col("position") % len(values)).cast("int")
    )
    return (
        with_global_position(sources, [col("source")], save)
        .withColumn("weight", weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add a token ``target`` by water-filling, redistributing capped sources' excess by weight."""
    weight = col("weight")
    cap = max_epochs * col("source_size")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(when(is_capped, cap)),
            sum_or_zero(when(~is_capped, weight)),
        ).first()
        next_ratio = (
            (total_share * total_tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_ratio <= tokens_per_weight:
            return sources.withColumn("target", least(tokens_per_weight * weight, cap))
        tokens_per_weight = next_ratio


def _plan_bucket_sampling(
    buckets: DataFrame, targets: DataFrame, seed: int, knapsack_budget: int
) -> DataFrame:
    """Build each bucket's ``plan``: source size, target, full epochs and extra sample count."""

    def compute_quotas(length_counts: pa.Table) -> pa.Table:
        length_counts = length_counts.sort_by("turn")
        sizes = length_counts["size"].to_numpy()
        counts = length_counts["n"].to_numpy()
        quotas = fit_budget(
            sizes, counts, length_counts["budget"][0].as_py(), knapsack_budget
        )
        return length_counts.select(["source", "size"]).append_column("quota", [quotas])

    target_sql = "cast(round(target) AS long)"
    targets = targets.selectExpr(
        "*",
        f"{target_sql} div greatest(source_size, 1) AS epochs",
        f"{target_sql} % greatest(source_size, 1) AS budget",
    )
    length_counts = (
        buckets.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n"))
    )
    quotas = (
        join_on(length_counts, targets.select("source", "budget"), ["source"])
        .withColumn("turn", xxhash64(lit(seed), "size"))
        .groupBy("source")
        .applyInArrow(compute_quotas, "source string, size long, quota long")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("source", "size").orderBy("lot")
    ) - col("n")
    remaining_quota = (coalesce("quota", lit(0)) - n_preceding).alias("picks")
    buckets = buckets.join(quotas, ["source", "size"], "left").select(
        *_BUCKET_KEY, remaining_quota
    )
    plan = struct("source_size", "target", "epochs", "picks").alias("plan")
    return join_on(buckets, targets, ["source"]).select(*_BUCKET_KEY, plan)
