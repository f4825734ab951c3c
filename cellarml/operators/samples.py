"""Cleaning of labelled sample rows: exact-repeat removal, usability checks and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.columns import all_present, feature_array
from cellarml.layout import MEASUREMENTS, TARGET


def distinct_samples(samples: DataFrame, key: str = "sample_id") -> DataFrame:
    """One row per key.  Rows sharing a key are exact copies, so any copy represents them.

    Planned as a hash aggregate on the key with a partial (map-side) step, so copies that
    share a partition collapse before the shuffle.
    """
    return samples.dropDuplicates([key])


def usable_samples(
    samples: DataFrame,
    measurements: Sequence[str] = MEASUREMENTS,
    target: str | None = TARGET,
    key: str = "sample_id",
) -> DataFrame:
    """Distinct samples whose measurements are all present (skip policy).

    With ``target`` set, rows without a grade are skipped too; pass ``None`` to keep them
    (scoring needs no grade).
    """
    cond = all_present(measurements)
    if target is not None:
        cond = cond & F.col(target).isNotNull()
    # Copies are identical, so filtering first is exact and shuffles usable rows only.
    return distinct_samples(samples.where(cond), key)


def assemble(
    samples: DataFrame,
    measurements: Sequence[str] = MEASUREMENTS,
    key: str = "sample_id",
    output: str = "features",
) -> DataFrame:
    """Feature vectors ``(key, features array<double>)`` of usable samples; the grade is ignored."""
    usable = usable_samples(samples, measurements, target=None, key=key)
    return usable.select(key, feature_array(measurements).alias(output))


def unusable_samples(
    samples: DataFrame,
    measurements: Sequence[str] = MEASUREMENTS,
    target: str = TARGET,
    key: str = "sample_id",
) -> DataFrame:
    """Distinct samples that cannot be assembled or labelled, with the reason counted.

    ``null_features`` and ``nan_features`` count measurements that are null or NaN;
    ``missing_grade`` says the grade is null.  Implausible but present values are usable.
    """
    rows = distinct_samples(samples, key)
    nulls = sum((F.col(c).isNull().cast("int") for c in measurements), F.lit(0))
    nans = sum((F.coalesce(F.isnan(F.col(c)), F.lit(False)).cast("int") for c in measurements), F.lit(0))
    missing = F.col(target).isNull()
    return (
        rows.select(
            key,
            nulls.cast("int").alias("null_features"),
            nans.cast("int").alias("nan_features"),
            missing.alias("missing_grade"),
        )
        .where((F.col("null_features") > 0) | (F.col("nan_features") > 0) | F.col("missing_grade"))
    )


def measurement_validity(
    samples: DataFrame,
    columns: Sequence[str] = tuple(MEASUREMENTS) + (TARGET,),
    key: str = "sample_id",
) -> DataFrame:
    """Per column: distinct rows, nulls, NaN, negative values and present values.

    One pass: a single global aggregate over the distinct rows computes every count, and the
    wide result is turned into one row per column with ``stack``.
    """
    rows = distinct_samples(samples, key)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_if(F.coalesce(F.isnan(col), F.lit(False))).alias(f"a{i}"),
            F.count_if(col < 0).alias(f"g{i}"),
        ]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, a{i}, g{i}" for i, c in enumerate(columns))
    long = wide.selectExpr("rows", f"stack({len(columns)}, {stack}) as (column, nulls, nans, negatives)")
    return long.select(
        "column",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("nans").cast("bigint").alias("nans"),
        F.col("negatives").cast("bigint").alias("negatives"),
        (F.col("rows") - F.col("nulls") - F.col("nans")).cast("bigint").alias("present"),
    )


def preview(samples: DataFrame, n: int = 20, key: str = "sample_id") -> DataFrame:
    """The first ``n`` distinct rows by key, all columns: a repeatable quick look.

    ``orderBy(...).limit(n)`` is planned as a top-k (``TakeOrderedAndProject``): each
    partition keeps its own n smallest keys, so only ``n`` rows per partition move.
    """
    return distinct_samples(samples, key).orderBy(key).limit(n)


def first_copies(requests: DataFrame, columns: Sequence[str], measurements: Sequence[str] = (), skip_missing: bool = True) -> DataFrame:
    """``request_id`` and ``columns`` of each request, as it was first received.

    Requests that lack one of ``measurements`` are skipped, or are an error unless ``skip_missing``.
    """
    first = requests.groupBy("request_id").agg(F.min_by(F.struct(*columns), "received_at").alias("_first")).select("request_id", "_first.*")
    return require_present(first, measurements, skip_missing) if measurements else first


def require_present(rows: DataFrame, measurements: Sequence[str], skip_missing: bool = False) -> DataFrame:
    """``rows`` with all measurements; others are skipped, or an error unless ``skip_missing``."""
    if not skip_missing and rows.where(~all_present(measurements)).limit(1).count():
        raise ValueError("a measurement is missing; allow skipping such rows or repair them")
    return rows.where(all_present(measurements))
