"""Alert-event contracts: parse, localise, validate and clean raw alert lines.

Raw lines carry wall-clock text in a local zone. Each line is annotated once
with its parsed wall time, its instant and the first reason it is unusable,
and every contract output (clean events, quarantine, report, duplicates,
DST flags) is a filter or an aggregate over that annotation.
"""

from __future__ import annotations

from collections.abc import Sequence
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertcast.functions.time import (
    DEFAULT_ZONE,
    is_repeated_wall_time,
    is_skipped_wall_time,
    parse_wall_time,
    wall_to_instant,
)

MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"
DST_GAP = "dst_gap"
MISSING_REGION = "missing_region"


def annotate_alert_rows(
    rows: DataFrame,
    time_col: str = "timestamp",
    region_col: str = "region",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Add ``wall_time``, ``event_ts`` and ``reject_reason`` to raw alert lines.

    ``reject_reason`` is the first failing check in the order missing time,
    unparseable time, wall time skipped by DST, missing region; NULL when the
    line is usable. A wall time repeated by DST takes the earlier instant.
    """
    text = F.col(time_col)
    wall = parse_wall_time(text)
    skipped = is_skipped_wall_time(wall, zone)
    region = F.col(region_col)
    reason = (
        F.when(text.isNull() | (F.trim(text) == ""), F.lit(MISSING_TIME))
        .when(wall.isNull(), F.lit(BAD_TIME))
        .when(skipped, F.lit(DST_GAP))
        .when(region.isNull() | (region == ""), F.lit(MISSING_REGION))
    )
    return rows.withColumns(
        {
            "wall_time": wall,
            "event_ts": F.when(wall.isNotNull() & ~skipped, wall_to_instant(wall, zone)),
            "reject_reason": reason,
        }
    )


def clean_alert_events(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per distinct ``row_id`` with a usable local time and a region.

    Region, location and alert type are kept exactly as stored. Re-delivered
    copies (same ``row_id``) collapse to one row; re-reports under a new
    ``row_id`` are kept.

    Lines with texts can only be made distinct by sorting them. They are dealt by
    ``row_id`` first: few are copies, so sorting them before the shuffle too would
    spare none of it, and whole input files are more than a task can sort in memory.
    """
    slim = rows.select("row_id", "timestamp", "region", "location", "alert_type")
    usable = (
        annotate_alert_rows(slim, zone=zone)
        .where(F.col("reject_reason").isNull())
        .select("row_id", "event_ts", "region", "location", "alert_type")
    )
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return usable.repartition(parts, "row_id").dropDuplicates(["row_id"])


def quarantine_alert_rows(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per distinct rejected ``row_id`` with its raw time, region and reason."""
    slim = rows.select("row_id", "timestamp", "region")
    return (
        annotate_alert_rows(slim, zone=zone)
        .where(F.col("reject_reason").isNotNull())
        .select("row_id", "timestamp", "region", F.col("reject_reason").alias("reason"))
        .dropDuplicates(["row_id"])
    )


def _usable_key(df: DataFrame) -> Column:
    region = F.col("region")
    return F.col("event_ts").isNotNull() & region.isNotNull() & (region != "")


def event_contract_report(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Five contract checks over all lines, copies included.

    Null time, null region, empty or blank region, unusable non-null time, and
    the number of lines in groups of two or more sharing instant and region.
    """
    ann = annotate_alert_rows(rows.select("row_id", "timestamp", "region"), zone=zone)
    ts, region = F.col("timestamp"), F.col("region")
    # One grouped pass: per (instant, region) the group size and the per-line check
    # counts, then one roll-up. The sums are algebraic, so partial aggregation
    # absorbs hot keys, and the annotation is computed once for all five checks.
    per_key = ann.groupBy("event_ts", "region").agg(
        F.count("*").alias("_n"),
        F.count_if(ts.isNull()).alias("nulls_timestamp"),
        F.count_if(region.isNull()).alias("nulls_region"),
        F.count_if(region.isNotNull() & (F.trim(region) == "")).alias("empty_region"),
        F.count_if(ts.isNotNull() & F.col("event_ts").isNull()).alias("bad_timestamp"),
    )

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    counted = ["nulls_timestamp", "nulls_region", "empty_region", "bad_timestamp"]
    dup_lines = F.when(_usable_key(per_key) & (F.col("_n") > 1), F.col("_n"))
    totals = per_key.agg(*[total(F.col(c)).alias(c) for c in counted], total(dup_lines).alias("dup_rows"))

    def check(name: str, column: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check"),
            F.lit(column).alias("column"),
            value.cast("bigint").alias("violations"),
        )

    stacked = totals.select(
        F.explode(
            F.array(
                check("nulls", "timestamp", F.col("nulls_timestamp")),
                check("nulls", "region", F.col("nulls_region")),
                check("empty", "region", F.col("empty_region")),
                check("unparseable", "timestamp", F.col("bad_timestamp")),
                check("duplicates", "timestamp+region", F.col("dup_rows")),
            )
        ).alias("r")
    )
    return stacked.select(
        F.col("r.check").alias("check"),
        F.col("r.column").alias("column"),
        F.col("r.violations").alias("violations"),
        (F.col("r.violations") == 0).alias("passed"),
    )


def duplicate_event_keys(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every (instant, region) pair held by two or more usable lines, copies included."""
    ann = annotate_alert_rows(rows.select("row_id", "timestamp", "region"), zone=zone)
    return (
        ann.where(_usable_key(ann))
        .groupBy("event_ts", "region")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("row_id").alias("distinct_row_ids"),
        )
        .where(F.col("rows") > 1)
    )


def ambiguous_wall_times(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct lines whose parsed wall time is skipped or repeated by a DST change."""
    wall = F.col("wall_time")
    kind = F.when(is_skipped_wall_time(wall, zone), F.lit("skipped")).when(
        is_repeated_wall_time(wall, zone), F.lit("repeated")
    )
    return (
        rows.select("row_id", parse_wall_time(F.col("timestamp")).alias("wall_time"))
        .where(F.col("wall_time").isNotNull())
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .dropDuplicates(["row_id"])
    )


# Generic table contracts -----------------------------------------------------------


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise ``ValueError`` naming the missing columns (sorted), or when ``df`` is empty."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"Missing required columns: {missing}")
    if df.isEmpty():
        raise ValueError("Input table is empty")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, nulls)`` for each listed column from one scan; NaN counts as null."""
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        col = F.col(c)
        if types[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    wide = df.agg(*[F.count_if(missing(c)).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column", "nulls")


def duplicate_row_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Total rows in groups sharing ``subset`` (whole row when None); a pair counts 2."""
    keys = list(subset) if subset else df.columns
    return (
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > 1)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    )


def validate_events(df: DataFrame, time_col: str, region_col: str | None = None) -> None:
    """Strict contract: columns present, no nulls, no duplicate (time, region) keys."""
    keys = [time_col] + ([region_col] if region_col else [])
    require_columns(df, keys)
    nulls = {r["column"]: r["nulls"] for r in null_counts(df, keys).collect()}
    bad = {c: n for c, n in nulls.items() if n}
    if bad:
        raise ValueError(f"Null values in required columns: {bad}")
    dup = duplicate_row_count(df, keys if region_col else None).first()["duplicate_rows"]
    if dup:
        raise ValueError(f"Found {dup} duplicate rows on {keys if region_col else 'all columns'}")


def check_time_zone(df: DataFrame, time_col: str, zone: str = DEFAULT_ZONE) -> None:
    """Require ``time_col`` to hold instants (``TIMESTAMP``, not wall-clock
    ``TIMESTAMP_NTZ``) and ``zone`` to be a known region-based zone id.

    Spark instants carry no zone of their own; the zone is applied when local
    fields are derived, so the check is on the column type and the zone name.
    """
    require_columns(df, [time_col])
    kind = dict(df.dtypes)[time_col]
    if kind != "timestamp":
        raise ValueError(f"Column {time_col!r} must hold instants (timestamp), found {kind}")
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError) as exc:
        raise ValueError(f"Unknown time zone {zone!r}") from exc
