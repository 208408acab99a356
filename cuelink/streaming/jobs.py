"""Structured Streaming versions of the linkage jobs.

Report lines are read as a stream of Parquet files with the fixed report
schema.  Every job keeps its progress (offsets and state) in a checkpoint
folder, so a restart after a stop resumes where it left off; sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writes that replace
one folder per batch id, so a replayed batch overwrites what it wrote
before instead of adding to it.  No job drops a line for arriving late or
out of order: what has to be remembered is a stored table, not stream state
behind a watermark.

``run_until_caught_up`` processes everything available and stops, which is
how the jobs run on a schedule; the same queries run continuously with any
other trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cuelink.functions import text
from cuelink.operators import matching
from cuelink.operators.analytics import floor_div, utc_date
from cuelink.operators.frames import desc, pick_first, positive_sum
from cuelink.operators.quality import REPORT_COLUMNS
from cuelink.sources import schemas
from cuelink.sources.tables import load_usage_reports

_MICROS_PER_MINUTE = 60_000_000


def report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report lines as a stream, with the fixed report schema.

    ``path`` is a folder that receives Parquet files, or one Parquet file
    (its folder is then watched for that file name only).
    """
    reader = spark.readStream.schema(schemas.USAGE_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schemas.USAGE_REPORTS).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single and path.rstrip("/").endswith(".parquet"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _write_batch(rows: DataFrame, base: str, batch_id: int, *partition_by: str) -> None:
    """Store a batch's rows under its id; a replayed batch replaces what it stored before."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{base}/batch={batch_id}")


def _start_table(spark: SparkSession, base: str, schema: str, *partition_by: str) -> None:
    """Make an empty first batch, so that a table can be read before any rows came."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("ignore").partitionBy(*partition_by).parquet(f"{base}/batch=-1")


def _stored(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All stored batches, with their id as ``batch``."""
    return spark.read.schema(f"{schema}, batch int").parquet(base)


# Keyed lines -----------------------------------------------------------------


def stream_keyed_reports(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Append every arriving line with its title key to a table; returns the table."""
    lines = load_usage_reports(report_stream(spark, source))
    keyed = lines.select(
        schemas.ID, "input_title", text.title_key("input_title").alias("my_lookup_key"), "received_at"
    )
    run_until_caught_up(
        keyed.writeStream.format("parquet")
        .option("path", f"{work}/table")
        .option("checkpointLocation", f"{work}/progress")
        .outputMode("append")
    )
    return spark.read.parquet(f"{work}/table")


# Dropping resent lines -------------------------------------------------------


_DISTINCT_LINES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.USAGE_REPORTS) + ", arrived string"


def stream_dedup_reports(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Pass every distinct line on once, values as stored; returns the output table.

    A resent copy is identical in every column, its arrival included, so it
    can only repeat lines with the same arrival.  Every batch is compared with
    the stored lines of the months it touches, however old they are, and adds
    the lines that are new.  The files are sorted by arrival, so that of a
    month only the span the batch covers is read.
    """
    table = f"{work}/table"
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in (*REPORT_COLUMNS, "arrived")]

    def add_new(batch: DataFrame, batch_id: int) -> None:
        month = F.trunc(utc_date("received_at"), "month").cast("string")
        lines = batch.select(*REPORT_COLUMNS, F.coalesce(month, F.lit("unknown")).alias("arrived")).distinct()
        micros = F.unix_micros("received_at")
        months, first, last = lines.agg(F.collect_set("arrived"), F.min(micros), F.max(micros)).first()
        old = _stored(batch.sparkSession, table, _DISTINCT_LINES).where(
            (F.col("batch") < batch_id) & F.col("arrived").isin(months)
            & (F.col("received_at").isNull() | F.col("received_at").between(*[F.timestamp_micros(F.lit(t)) for t in (first, last)]))
        )
        new = lines.alias("n").join(old.alias("o"), same, "left_anti")
        _write_batch(new.sortWithinPartitions("arrived", "received_at"), table, batch_id, "arrived")

    _start_table(spark, table, _DISTINCT_LINES, "arrived")
    run_until_caught_up(
        report_stream(spark, source).writeStream.foreachBatch(add_new)
        .option("checkpointLocation", f"{work}/progress")
    )
    return _stored(spark, table, _DISTINCT_LINES).select(*REPORT_COLUMNS)


# Matching as lines arrive ----------------------------------------------------


def stream_match_reports(
    spark: SparkSession, source: str, lookup: DataFrame, catalog: DataFrame, work: str
) -> DataFrame:
    """Keep a per-id match table current as lines arrive; returns the table.

    Every batch is linked like any table and stores the winners of its ids.
    The winner of an id over several batches is the first of theirs, so the
    order of arrival does not matter and a replayed batch changes nothing.
    """
    updates = f"{work}/updates"
    # A winner holds a report line's text and arrival and its song.
    types = {f.name: f.dataType.simpleString() for f in schemas.USAGE_REPORTS}
    types |= {"similarity": "int", "distance": "int"}
    columns = (*schemas.BEST_MATCH_COLUMNS, "received_at")
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)

    def store_winners(batch: DataFrame, batch_id: int) -> None:
        found = matching.winners(load_usage_reports(batch), lookup, catalog)
        _write_batch(found.select(*columns), updates, batch_id)

    _start_table(spark, updates, schema)
    run_until_caught_up(
        report_stream(spark, source).writeStream.foreachBatch(store_winners)
        .option("checkpointLocation", f"{work}/progress")
    )
    return matching.pick_winners(_stored(spark, updates, schema)).select(*schemas.BEST_MATCH_COLUMNS)


# Daily plays with a closing time -----------------------------------------------

CLOSE_AFTER_DAYS = 3
_DAY_COUNTS = "licensee string, report_rows bigint, plays bigint, day date"


def stream_daily_plays(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Plays per (day of play, licensee), counting lines received before the day
    closes (three days after it ends); later lines go to a side table.

    Every batch writes, under its batch id, its partial counts, its late
    lines, and the totals of the days its arrivals closed.  A closed day that
    an on-time line reaches only now, out of order, is written again;
    :func:`closed_days` reads the latest version.  Returns the totals of
    every day.
    """
    lines = load_usage_reports(report_stream(spark, source))
    partials, late, closed, clocks = (f"{work}/{n}" for n in ("partials", "late", "closed", "clocks"))

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        played = batch.where(F.col("played_at").isNotNull()).withColumn("day", utc_date("played_at"))
        on_time = F.coalesce(utc_date("received_at") <= F.date_add("day", CLOSE_AFTER_DAYS), F.lit(False))
        _write_batch(played.where(~on_time).select(*REPORT_COLUMNS), late, batch_id)
        counts = played.where(on_time).groupBy("day", "licensee").agg(
            F.count(F.lit(1)).alias("report_rows"), positive_sum("play_count").alias("plays")
        )
        _write_batch(counts, partials, batch_id)
        # The stream's clock: the latest day of arrival seen up to this batch.
        _write_batch(batch.agg(utc_date(F.max("received_at")).alias("clock")), clocks, batch_id)
        known = F.col("batch") < batch_id
        before, now = _stored(session, clocks, "clock date").where(F.col("batch") <= batch_id).agg(
            F.max(F.when(known, F.col("clock"))), F.max("clock")
        ).first()
        seen = _stored(session, partials, _DAY_COUNTS).where(F.col("batch") <= batch_id)
        touched = [r.day for r in seen.where(~known).select("day").distinct().collect()]  # one value a day
        closes = F.date_add("day", CLOSE_AFTER_DAYS + 1)
        changed = F.col("day").isin(touched) | F.lit(before is None) | (closes > F.lit(before))
        _write_batch(daily_totals(seen.where((closes <= F.lit(now)) & changed)), closed, batch_id)

    _start_table(spark, partials, _DAY_COUNTS)
    _start_table(spark, closed, _DAY_COUNTS)
    run_until_caught_up(
        lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{work}/progress")
    )
    return daily_totals(_stored(spark, partials, _DAY_COUNTS))


def daily_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day", "licensee").agg(
        F.sum("report_rows").alias("report_rows"), F.sum("plays").alias("plays")
    )


def closed_days(spark: SparkSession, work: str) -> DataFrame:
    """The totals of the days that :func:`stream_daily_plays` has closed so far under ``work``."""
    versions = _stored(spark, f"{work}/closed", _DAY_COUNTS)
    latest = pick_first(versions, ["day", "licensee"], [desc("batch")], ["report_rows", "plays"])
    return latest.select("day", "licensee", "report_rows", "plays")


# Delivery sessions --------------------------------------------------------------

QUIET_MINUTES = 30
_PIECES = "licensee string, slot bigint, first timestamp, last timestamp, report_rows bigint"


def stream_delivery_sessions(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Sessions of each licensee's arrivals, separated by 30 or more quiet minutes.

    Lines that arrive within one half-hour of the clock always share a
    session, so every batch stores one piece per licensee and half-hour.
    Returns all sessions so far, the last ones still open to new lines;
    :func:`closed_sessions` leaves those out.
    """
    pieces = f"{work}/pieces"

    def add_pieces(batch: DataFrame, batch_id: int) -> None:
        slot = floor_div(F.unix_micros("received_at"), QUIET_MINUTES * _MICROS_PER_MINUTE)
        found = batch.where(F.col("received_at").isNotNull()).groupBy("licensee", slot.alias("slot")).agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("report_rows")
        )
        _write_batch(found, pieces, batch_id)

    _start_table(spark, pieces, _PIECES)
    run_until_caught_up(
        report_stream(spark, source).writeStream.foreachBatch(add_pieces)
        .option("checkpointLocation", f"{work}/progress")
    )
    return joined_sessions(_stored(spark, pieces, _PIECES))


def joined_sessions(pieces: DataFrame) -> DataFrame:
    """Sessions from the stored pieces, whatever order they came in."""
    slots = pieces.groupBy("licensee", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("report_rows").alias("report_rows")
    )
    quiet = F.expr(f"INTERVAL {QUIET_MINUTES} MINUTES")
    by_time = Window.partitionBy("licensee").orderBy("slot")
    starts = F.coalesce(F.col("first") >= F.lag("last").over(by_time) + quiet, F.lit(True))
    numbered = slots.withColumn("starts", starts).withColumn("session", F.sum(F.col("starts").cast("int")).over(by_time))
    return numbered.groupBy("licensee", "session").agg(
        F.min("first").alias("session_start"), (F.max("last") + quiet).alias("session_end"),
        F.sum("report_rows").alias("report_rows"),
    ).drop("session")


def closed_sessions(spark: SparkSession, work: str) -> DataFrame:
    """The sessions under ``work`` that ended by the latest arrival of any licensee."""
    pieces = _stored(spark, f"{work}/pieces", _PIECES)
    latest = pieces.agg(F.unix_micros(F.max("last"))).first()[0]
    return joined_sessions(pieces).where(F.unix_micros("session_end") <= F.lit(latest))
