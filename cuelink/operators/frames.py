"""Generic DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuelink.session import shuffles_freed, work_dir


@dataclass(frozen=True)
class By:
    """One term of an ordering: an expression, its direction and where NULLs go."""

    expr: Column | str
    descending: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def asc(expr: Column | str, nulls_last: bool = True) -> By:
    return By(expr, False, nulls_last)


def desc(expr: Column | str, nulls_last: bool = True) -> By:
    return By(expr, True, nulls_last)


def _sort_terms(df: DataFrame, order: Sequence[By]) -> list[Column]:
    """Struct fields whose ascending comparison is the requested ordering.

    A NULL flag goes in front of every term, so NULL placement never depends
    on how structs compare NULL fields; descending terms are negated, which
    is why they must be numeric or timestamps.
    """
    fields: list[Column] = []
    probe = df.select(*[t.column() for t in order]).schema.fields
    for i, (term, field) in enumerate(zip(order, probe)):
        c = term.column()
        flag = c.isNull() if term.nulls_last else c.isNotNull()
        fields.append(flag.alias(f"_n{i}"))
        if term.descending:
            dtype = field.dataType
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                c = -F.unix_micros(c.cast("timestamp"))
            elif isinstance(dtype, T.BooleanType):
                c = ~c
            elif isinstance(dtype, T.NumericType):
                c = -c.cast("long") if isinstance(dtype, T.IntegralType) else -c
            else:
                raise TypeError(f"descending order needs a numeric term, got {dtype}")
        fields.append(c.alias(f"_k{i}"))
    return fields


def pick_first(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[By],
    keep: Sequence[str],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group of ``by``: the first row by ``order``, with columns ``keep``.

    This is an arg-min aggregate, ``min(struct(order..., keep...))``, so Spark
    aggregates partially before the shuffle: a hot group collapses to one row
    per map task instead of travelling whole to one reducer.  Rows tied on
    every ordering term resolve by the kept values themselves, so the result
    never depends on partitioning.  ``extra`` aggregates (aliased) are
    computed in the same pass and kept beside the chosen row.
    """
    keep = [c for c in keep if c not in by]
    best = first_of(df, order, keep).alias("_best")
    grouped = df.groupBy(*by).agg(best, *extra)
    extra_names = [c for c in grouped.columns if c not in (*by, "_best")]
    return grouped.select(
        *by, *[F.col(f"_best.`{c}`").alias(c) for c in keep], *extra_names
    )


def first_of(df: DataFrame, order: Sequence[By], keep: Sequence[str], among: Column | None = None) -> Column:
    """Aggregate: the ``keep`` values of the first row by ``order``, as a struct.

    Only rows for which ``among`` is true count, if it is given; without any, all values are NULL.

    Kept columns that are ascending terms of the order are read back from
    there, so every row is shuffled with one copy of them.
    """
    terms = {t.expr: f"_k{i}" for i, t in enumerate(order) if isinstance(t.expr, str) and not t.descending}
    payload = [F.col(f"`{c}`").alias(c) for c in keep if c not in terms]
    row = F.struct(*_sort_terms(df, order), *payload)
    least = F.min(row if among is None else F.when(among, row))
    return F.struct(*[least.getField(terms.get(c, c)).alias(c) for c in keep])


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group, numbered from 1 without gaps.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so no task ever holds more than ``n`` rows of a group per input
    partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table by ``order``, ranked from 1.

    ``limit`` after a sort runs as a take-ordered: every partition keeps its
    own best ``n`` and only those are merged.
    """
    ranked = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return ranked.withColumn(rank_col, F.row_number().over(w))


def positive_sum(c: Column | str) -> Column:
    """Sum of the positive values, 0 when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.when(c > 0, c)), F.lit(0)).cast("long")


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` as a compressed table in the shared folder and continue from there.

    Filters on expensive computed columns (a title key, say) are otherwise
    pushed below the computation and evaluate it a second time; above a
    stored table they only read the stored value.  Use it on tables that are
    small next to their input, such as one row per distinct title.
    """
    path = work_dir(df.sparkSession, "intermediate")
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
