"""Mixing sources to target weights by repeating and thinning their documents. Only built-in functions are used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.frames import unique_column_name
from lotwise.plans.joins import broadcast_if_small
from lotwise.plans.ordered import running_sum, with_running_aggregates
from lotwise.sources.scratch import materialize


def word_count(text: str = "text") -> Column:
    """The number of runs between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat and thin ``docs`` so that each ``source`` brings its share of the tokens, as counted by ``size``.

    This is :func:`repetition_rates`, :func:`with_redraws` and :func:`repeat_documents`, which state the details.
    """
    sized = materialize(docs.select("doc_id", "source", size.alias("size")))
    rates = compute_sampling_rates(sized, weights, F.col("size"), budget, max_rate)
    return resample_documents(
        docs, with_redraws(sized, rates, F.col("size"), seed), seed
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give each ``source``, by code point and with null last, the next ``weight`` of a repeating cycle."""
    sources = docs.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    numbered = with_running_aggregates(
        sources, ["unnamed", "source"], nth=running_sum(F.lit(1))
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("nth") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def compute_sampling_rates(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, its ``target`` and their ratio, the ``rate``.

    The sources share ``budget`` times the size of all documents by ``weight``. A target stops at ``max_rate`` times
    the source's size, and the excess is shared among the others by weight, until none is above.

    Null is a source like any other, and a null size is 0. Weights listed for one source add up. A source without a
    positive weight, or without size, has target and rate 0. No documents give no rows.
    """
    sized = docs.select("source", F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    listed = sized.unionByName(
        weights.select("source", F.col("weight").cast("double")),
        allowMissingColumns=True,
    )
    totals = listed.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources = materialize(totals.where(F.col("source_size").isNotNull()))

    limit = F.col("source_size") * float(max_rate)
    is_weighted = F.col("weight") > 0
    all_sizes, all_weights = sources.agg(
        F.sum("source_size"), F.sum(F.when(is_weighted, F.col("weight")))
    ).first()

    # Sources reach their limits in the order of limit per weight. If all before one are full, the rest share what
    # is left at some amount per weight, and the largest of those amounts is where resharing comes to rest.
    filling = with_running_aggregates(
        sources.where(is_weighted).withColumn("full_at", limit / F.col("weight")),
        ["full_at", "source"],
        used=running_sum(limit, inclusive=False),
        served=running_sum(F.col("weight"), inclusive=False),
    )
    left = budget * (all_sizes or 0) - F.coalesce("used", F.lit(0.0))
    per_weight = F.try_divide(
        left, (all_weights or 0.0) - F.coalesce("served", F.lit(0.0))
    )
    level = filling.agg(F.max(per_weight)).first()[0] or 0.0

    target = F.when(is_weighted, F.least(limit, level * F.col("weight"))).otherwise(0.0)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_redraws(
    docs: DataFrame,
    rates: DataFrame,
    size: Column,
    seed: int = 0,
    tolerance: float = 0.02,
    attempts: int = 32,
) -> DataFrame:
    """Add to ``rates`` the number of ``redraws`` after which a source lands within ``tolerance`` of its target.

    Over many documents the draws even out, and the first stands. A source of few or very unequal documents can miss
    widely by chance, so it is drawn again with the next seed (rejective sampling), and gets the closest of all
    ``attempts`` if none is near enough. That favours draws which fit, so a document that is a large part of its
    source no longer has exactly the fraction as its chance. All attempts are summed in one pass, before the shuffle.

    Null is a source like any other, a null size is 0, and a source without documents gives no row.
    """
    sized = docs.select(
        "doc_id", "source", F.coalesce(size.cast("long"), F.lit(0)).alias("size")
    )
    taken = [
        F.sum(F.col("size") * _copy_count(F.col("plan.rate"), F.lit(seed), F.lit(n)))
        for n in range(attempts)
    ]
    totals = (
        with_source_rates(sized, rates, "plan")
        .groupBy("plan")
        .agg(F.array(*taken).alias("taken"))
    )
    target = F.col("plan.target")
    misses = F.transform(
        "taken", lambda total: F.greatest(F.abs(total - target), tolerance * target)
    )
    redraws = (F.array_position(misses, F.array_min(misses)) - 1).cast("int")
    return materialize(totals.select("plan.*", redraws.alias("redraws")))


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(rate) times, and once more with the fraction of its source's ``rate`` as probability.

    The draw is a hash of ``doc_id``, ``seed`` and the source's ``redraws``, if ``rates`` has them. So reruns and
    retried tasks agree, and a source's rows that share an id, null included, draw alike. All columns pass through
    unchanged, whatever their names, and none is added. A source without a rate gives no rows.
    """
    name = unique_column_name(docs, "plan")
    copy = unique_column_name(docs, "copy")
    redraws = F.col(name)["redraws"] if "redraws" in rates.columns else F.lit(0)
    copies = _copy_count(F.col(name)["rate"], F.lit(seed), redraws)
    numbers = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    return (
        with_source_rates(docs, rates, name)
        .withColumn(copy, F.explode(numbers))
        .drop(name, copy)
    )


def with_source_rates(docs: DataFrame, rates: DataFrame, name: str) -> DataFrame:
    """Add each document's row of ``rates`` as a struct called ``name``."""
    plans = rates.select(F.struct(*rates.columns).alias(name))
    source = F.col(name)["source"]
    values = (
        len(rates.columns)
        + F.coalesce(F.octet_length(source.cast("string")), F.lit(0)) / 8
    )
    return docs.join(
        broadcast_if_small(plans, values), F.col("source").eqNullSafe(source)
    )


def _copy_count(rate: Column, seed: Column, redraws: Column) -> Column:
    draw = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), seed, redraws), 11
    ) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
