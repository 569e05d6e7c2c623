"""Relational operators: ranking, grouping, profiling and key checks.

All are compositions of DataFrame operations, so Catalyst pushes filters and
projections into the scans and plans partial (map-side) aggregation before
every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import NUMBER_TEXT, strict_long
from ..session import materialize


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total order, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every partition keeps
    its own k best rows and only those reach the final merge, so no full sort or
    shuffle of the input happens.  The numbering window then sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """All rows whose ``value`` equals the column maximum (ties kept).

    The maximum is a one-row aggregate; a left-semi join against it keeps the
    plan a broadcast of a single row rather than a sort.
    """
    top = df.agg(F.max(value).alias("__max"))
    return df.join(top.hint("broadcast"), F.col(value) == F.col("__max"), "left_semi")


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def crosstab_zero_filled(df: DataFrame, row_key: str, col_key: str, name: str = "n") -> DataFrame:
    """Counts for every (row value, column value) combination, 0 when absent.

    The combinations are the result itself, so the grid of the distinct row and
    column values is built in full and the grouped counts are joined to it; NULL
    is a value like any other.
    """
    counts = df.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias("__n"))
    found = counts.select(F.col(row_key).alias("__row"), F.col(col_key).alias("__col"), "__n")
    grid = df.select(row_key).distinct().crossJoin(df.select(col_key).distinct())
    same = F.col(row_key).eqNullSafe(F.col("__row")) & F.col(col_key).eqNullSafe(F.col("__col"))
    return grid.join(found, same, "left").select(row_key, col_key, F.coalesce("__n", F.lit(0)).alias(name))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, typed.

    One pass computes every statistic for every column; ``stack`` then turns
    the single result row into one row per column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`"
                      for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {parts}) AS (column_name, n, mean, stddev, min, max)")


def profile_text_columns(df: DataFrame, sentinels: Sequence[str] = ("", "?")) -> DataFrame:
    """Type, missing and distinct values of every text column: ``column_name, data_type, missing, distinct_values``.

    Outer spaces are ignored; NULL and ``sentinels`` are missing.  A column is
    ``bigint`` if all its values are integers of 64 bits, else ``double`` if all
    are decimal numbers, else ``string`` (also without any value).  Values are
    counted before they are compared, so repeated ones are looked at once.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.trim(F.col(c)).alias("value"))
                                          for c in df.columns])).alias("cell")).select("cell.*")
    known = F.when(~F.col("value").isin(*sentinels), F.col("value"))
    values = cells.select("column_name", known.alias("value")).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    whole = strict_long("value", trim=False).isNotNull()
    data_type = (F.when(F.count("value") == 0, "string").when(F.every(F.col("value").isNull() | whole), "bigint")
                 .when(F.every(F.col("value").isNull() | F.col("value").rlike(NUMBER_TEXT)), "double")
                 .otherwise("string"))
    return values.groupBy("column_name").agg(
        data_type.alias("data_type"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .alias("missing"), F.count("value").alias("distinct_values"))


def key_violations(df: DataFrame, keys: Sequence[str], not_null: Sequence[str]) -> DataFrame:
    """Keys that break a primary key (held by several rows) or a NOT NULL rule.

    One grouped pass counts, per key, all rows and the rows with a NULL in any
    ``not_null`` column; each key yields up to two problem rows.
    """
    any_null = F.lit(False)
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count(F.when(any_null, 1)).alias("__null_rows"))
    problems = F.filter(
        F.array(
            F.when(F.col("__rows") > 1,
                   F.struct(F.lit("duplicate_key").alias("problem"), F.col("__rows").alias("n"))),
            F.when(F.col("__null_rows") > 0,
                   F.struct(F.lit("null_value").alias("problem"), F.col("__null_rows").alias("n")))),
        lambda x: x.isNotNull())
    return (per_key.where((F.col("__rows") > 1) | (F.col("__null_rows") > 0))
            .select(*keys, F.explode(problems).alias("p"))
            .select(*keys, F.col("p.problem").alias("problem"), F.col("p.n").cast("bigint").alias("n")))


def valid_by_key(df: DataFrame, keys: Sequence[str], not_null: Sequence[str]) -> DataFrame:
    """Rows whose key occurs once and whose ``not_null`` columns are all set."""
    w = Window.partitionBy(*keys)
    ok = F.lit(True)
    for c in not_null:
        ok = ok & F.col(c).isNotNull()
    return (df.withColumn("__key_rows", F.count(F.lit(1)).over(w))
            .where((F.col("__key_rows") == 1) & ok).drop("__key_rows"))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest under ``order`` (all columns of that row).

    ``max_by`` over a struct keeps the aggregation partial before the shuffle,
    so a key with millions of versions still moves one candidate per partition.
    """
    others = [c for c in df.columns if c not in keys]
    order_key = F.struct(*order)
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order_key).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def sorted_joined_list(values: Column, sep: str = ",") -> Column:
    """Aggregate: values sorted ascending and joined as text (repeats kept)."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(values)),
                                    lambda x: x.cast("string")), sep)


def with_positions(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in a total order without pulling them into one task.

    Rows are range-partitioned by the order, sorted within partitions and
    stored with an id that holds the partition (upper bits) and the place in it
    (lower 33 bits).  Offsets and rows both come from that stored table: the
    range boundaries are sampled, so a second partitioning could differ.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    stored = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("__id", F.monotonically_increasing_id()), "positions")
    tagged = stored.withColumn("__pid", F.shiftright("__id", 33))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__off"))
    place = F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (tagged.join(offsets.hint("broadcast"), "__pid").withColumn(name, F.col("__off") + place)
            .drop("__pid", "__id", "__off"))


def head_tail(df: DataFrame, order: Sequence[str], n: int, part: str = "part") -> DataFrame:
    """First and last ``n`` rows under ``order`` (ascending), ranked 1..n in each part.

    Both ends are top-k selections; in the tail, rank ``n`` is the very last row.
    """
    head = top_k(df, [F.col(c).asc() for c in order], n).withColumn(part, F.lit("head"))
    tail = top_k(df, [F.col(c).desc() for c in order], n)
    tail = tail.withColumn("rank", (F.lit(n + 1) - F.col("rank")).cast("int")).withColumn(part, F.lit("tail"))
    return head.unionByName(tail)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename in bulk; without a mapping, spaces and dashes in names become underscores."""
    mapping = mapping or {c: c.replace(" ", "_").replace("-", "_") for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to other types; a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_patterns(df: DataFrame, col: str, patterns: Sequence[str], how: str = "all") -> DataFrame:
    """Rows whose ``col`` matches all (``how="all"``) or any of several LIKE patterns."""
    if how not in ("all", "any"):
        raise ValueError("how must be 'all' or 'any'")
    conds = [F.col(col).like(p) for p in patterns]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if how == "all" else (cond | c)
    return df.where(cond)


def filter_ignore_case(df: DataFrame, col: str | Column, text: str) -> DataFrame:
    """Rows whose value, upper-cased, contains ``text`` upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return df.where(F.upper(c).contains(text.upper()))


def drop_missing(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = ("", "?")) -> DataFrame:
    """Drop rows holding NULL or, once trimmed, a sentinel text in any of ``cols``."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull() | F.trim(F.col(c).cast("string")).isin(*sentinels)
    return df.where(~bad)


def filter_field_count(df: DataFrame, col: str, sep: str, lo: int | None = None, hi: int | None = None,
                       drop_trailing: bool = True) -> DataFrame:
    """Lines whose number of ``sep``-separated fields lies in [lo, hi].

    With ``drop_trailing`` empty fields at the end of a line are not counted.
    """
    from ..functions.tokens import drop_trailing_empty, field_split
    fields = field_split(col, sep)
    n = F.size(drop_trailing_empty(fields) if drop_trailing else fields)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (n >= lo)
    if hi is not None:
        cond = cond & (n <= hi)
    return df.where(cond)


def running_totals(df: DataFrame, order: list[Column], cols: Sequence[str], suffix: str = "_upto",
                   partitions: int | None = None) -> DataFrame:
    """Cumulative sums of ``cols`` along a total order, without a single-task window.

    Rows are range-partitioned by ``order``; each partition's totals (one row
    per partition) give the offset its running sums start from, and the sums
    inside a partition are a window over that partition only.  Both read the
    stored partitions, since sampled range boundaries differ between runs.  Adds
    ``<col><suffix>`` for each column (inclusive of the current row).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    tagged = materialize(df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()), "totals")
    totals = tagged.groupBy("__pid").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                                       for c in cols])
    local = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(offsets.hint("broadcast"), "__pid")
    for c in cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"__o_{c}") + F.sum(c).over(local))
    return out.drop("__pid", *[f"__o_{c}" for c in cols])


#: How running values go on: within a partition, and from what earlier partitions hold.
RUNNING = {"sum": (F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + F.coalesce(own, F.lit(0))),
           "max": (F.max, F.greatest), "min": (F.min, F.least)}


def running_values(df: DataFrame, by: Sequence[str], order: list[Column], values: dict[str, tuple[str, Column]],
                   partitions: int | None = None) -> DataFrame:
    """Add running sums, maxima or minima along a total order within each group, the current row included.

    ``values`` maps a new column to ``(how, value)``.  A running maximum of
    ``struct(time, value)`` carries the latest value forward.  Groups may be of
    any size: rows are range-partitioned by group and order, so a large group
    spreads over many tasks.  Each partition starts from the totals of the group
    that reaches into it, which is one at most.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    tagged = materialize(df.repartitionByRange(n, *by, *order).withColumn("__pid", F.spark_partition_id()), "running")
    totals = tagged.groupBy("__pid", *by).agg(*[RUNNING[how][0](v).alias(f"__{c}") for c, (how, v) in values.items()])
    parts = Window.partitionBy(*by).orderBy("__pid")
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col("__pid").alias("__to"), *[F.col(c).alias(f"__by_{c}") for c in by], F.row_number().over(parts)
                            .alias("__place"), *[RUNNING[how][0](f"__{c}").over(before).alias(f"__before_{c}")
                                                 for c, (how, _) in values.items()]).where("__place > 1")
    same = F.col("__pid") == F.col("__to")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__by_{c}"))
    local = Window.partitionBy("__pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most one row per partition is carried over.
    return tagged.join(carried.hint("broadcast"), same, "left").select(*df.columns, *[
        RUNNING[how][1](F.col(f"__before_{c}"), RUNNING[how][0](v).over(local)).alias(c) for c, (how, v) in values.items()])


#: Parts into which a pass of ``exact_percentiles`` cuts a range of values.
CUTS = 4096


def exact_percentiles(df: DataFrame, key: str, value: str, percents: Sequence[int]) -> DataFrame:
    """``key, percent, n, value``: the smallest value of a key that ``percent`` % of its ``n`` values don't exceed.

    ``df`` is read several times, so callers should pass a stored table;
    ``value`` is a long.  Nothing is sorted: each pass counts the values in equal
    parts of the range in question and goes on with the part that holds the
    wanted place, so a range of 2**38 takes four passes, however many rows there
    are.  NULL values don't count.
    """
    rows = df.select(F.col(key).alias("k"), F.col(value).alias("v")).where("v IS NOT NULL")
    place = F.ceil(F.col("n") * F.col("percent") / 100).cast("long")
    goals = (rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
             .withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents]))).withColumn("place", place))
    goals = materialize(goals.withColumnRenamed("k", "of"), "percentile-goals")
    while not (open_goals := goals.where("low < high")).isEmpty():
        width = F.expr(f"(high - low) div {CUTS} + 1")
        parts = (rows.join(open_goals, F.col("k").eqNullSafe(F.col("of")) & F.col("v").between(F.col("low"), F.col("high")))
                 .groupBy(*goals.columns, F.expr("(v - low) div ((high - low) div %d + 1)" % CUTS).alias("part"))
                 .agg(F.count(F.lit(1)).alias("held")))
        upto = F.sum("held").over(Window.partitionBy("of", "percent").orderBy("part"))
        start = F.col("low") + F.col("part") * width
        found = (parts.withColumn("upto", upto).where("upto >= place AND upto - held < place")
                 .select("of", "n", start.alias("low"), F.least("high", start + width - 1).alias("high"), "percent",
                         (F.col("place") - F.col("upto") + F.col("held")).alias("place")))
        goals = materialize(goals.where("low = high").unionByName(found), "percentile-goals")
    return goals.select(F.col("of").alias(key), "percent", "n", F.col("low").alias(value))
