"""Play analytics over matched report lines, and catalog indexes.

Each report id contributes its current line (see
:func:`cuelink.operators.quality.current_lines`) and its best-match song,
both chosen in one aggregate by :func:`current_lines_with_match`.
Totals are two-phase aggregates; rankings keep only their top rows per
group before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuelink.functions import rules, text
from cuelink.operators.frames import first_of, materialize, positive_sum, top_n, top_n_per_group
from cuelink.sources.schemas import ID

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding down, exact for any 64-bit value."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def current_lines_with_match(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every id's current line beside its best-match song and similarity."""
    return current_of(lines_with_match(reports, lookup, catalog))


def lines_with_match(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every report line (non-NULL id), whole, beside its own best candidate song."""
    from cuelink.operators import matching
    from cuelink.operators.quality import REPORT_COLUMNS

    carry = tuple(c for c in REPORT_COLUMNS if c not in (ID, "input_title", "input_writers", "received_at"))
    return matching.line_bests(reports, lookup, catalog, carry=carry)


def current_of(scored: DataFrame) -> DataFrame:
    """The current line and the best-match song of every id of :func:`lines_with_match`."""
    return current_at(scored, {"now": F.lit(True)}).drop("state")


def current_at(scored: DataFrame, states: dict[str, Column]) -> DataFrame:
    """The same for several states of the table, each made of the lines its condition holds for.

    All choices are arg-min aggregates over the same lines, so one two-phase
    aggregate by id computes them together: one shuffle, no join.  An id has
    one row per ``state`` that has a line of it.
    """
    from cuelink.operators import matching
    from cuelink.operators.quality import CURRENT_LINE_ORDER, REPORT_COLUMNS

    line = [c for c in REPORT_COLUMNS if c != ID]
    chosen = []
    for state, holds in states.items():
        chosen.append(F.struct(
            F.lit(state).alias("state"),
            F.max(F.coalesce(holds, F.lit(False))).alias("known"),
            first_of(scored, matching.SONG_ORDER, ["database_song_code", "similarity"], among=holds).alias("w"),
            first_of(scored, CURRENT_LINE_ORDER, line, among=holds).alias("c"),
        ))
    if len(chosen) == 1:
        per_id = scored.groupBy(ID).agg(chosen[0].alias("_s"))
    else:
        per_id = scored.groupBy(ID).agg(F.array(*chosen).alias("_all")).select(ID, F.explode("_all").alias("_s"))
    per_id = per_id.where("_s.known").select(ID, "_s.state", F.col("_s.w").alias("_w"), F.col("_s.c").alias("_c"))
    return per_id.select(
        ID,
        "state",
        *[F.col(f"_c.{c}").alias(c) for c in REPORT_COLUMNS if c != ID],
        F.col("_w.database_song_code").alias("database_song_code"),
        F.col("_w.similarity").alias("similarity"),
    )


def matched_plays_by_song(lines: DataFrame) -> DataFrame:
    """Report ids, plays and licensees per matched song."""
    return (
        lines.where(F.col("database_song_code").isNotNull())
        .groupBy("database_song_code")
        .agg(
            F.count(F.lit(1)).alias("report_ids"),
            positive_sum("play_count").alias("plays"),
            F.countDistinct("licensee").alias("licensees"),
        )
    )


def plays_rollup(lines: DataFrame) -> DataFrame:
    """Plays per (song, month of play), per song, and in total (levels 0, 1, 2)."""
    base = lines.where(F.col("database_song_code").isNotNull() & F.col("played_at").isNotNull()).select(
        "database_song_code",
        F.trunc(utc_date("played_at"), "month").alias("month"),
        "play_count",
    )
    measures = [positive_sum("play_count").alias("plays"), F.count(F.lit(1)).alias("report_ids")]
    by_song = (
        base.rollup("database_song_code", "month")
        .agg(*measures, F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select(F.col("_g").cast("int").alias("level"), "database_song_code", "month", "plays", "report_ids")
    )
    total = base.agg(*measures).select(
        F.lit(2).alias("level"),
        F.lit(None).cast("string").alias("database_song_code"),
        F.lit(None).cast("date").alias("month"),
        "plays",
        "report_ids",
    )
    return by_song.unionByName(total)


def song_plays_per_licensee(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("database_song_code").isNotNull())
        .groupBy("licensee", "database_song_code")
        .agg(positive_sum("play_count").alias("plays"))
    )


def top_songs_per_licensee(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most-played matched songs of every licensee."""
    ranked = top_n_per_group(
        song_plays_per_licensee(lines),
        ["licensee"],
        [F.col("plays").desc(), F.col("database_song_code").asc()],
        n,
    )
    return ranked.select("licensee", F.col("rank").cast("int").alias("rank"), "database_song_code", "plays")


def match_quality_by_licensee(lines: DataFrame) -> DataFrame:
    """Per licensee: ids, matched ids, matches with a writer hit, match rate."""
    agg = lines.groupBy("licensee").agg(
        F.count(F.lit(1)).alias("report_ids"),
        F.count("database_song_code").alias("matched"),
        F.count(F.when(F.col("similarity") >= rules.WRITER_HIT_POINTS, 1)).alias("writer_hits"),
    )
    return agg.withColumn("match_rate", (F.col("matched") / F.col("report_ids")).cast("double"))


def match_rate_by_month(lines: DataFrame) -> DataFrame:
    """Per UTC month of play: ids, matched ids, matches on a writer hit, match rate.

    Lines without a play time have no month and are left out.  A falling
    rate points at catalog gaps or at senders whose data got worse.
    """
    dated = lines.where(F.col("played_at").isNotNull()).withColumn(
        "month", F.trunc(utc_date("played_at"), "month")
    )
    agg = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("report_ids"),
        F.count("database_song_code").alias("matched"),
        F.count(F.when(F.col("similarity") >= rules.WRITER_HIT_POINTS, 1)).alias("writer_hits"),
    )
    return agg.withColumn("match_rate", (F.col("matched") / F.col("report_ids")).cast("double"))


def unidentified_titles_top(lines: DataFrame, n: int = 50) -> DataFrame:
    """Title keys of unmatched current lines, ranked by plays."""
    unmatched = lines.where(F.col("database_song_code").isNull())
    per_title = unmatched.groupBy("input_title").agg(
        F.count(F.lit(1)).alias("report_ids"), positive_sum("play_count").alias("plays")
    )
    keyed = materialize(per_title.withColumn("my_lookup_key", text.title_key("input_title")))
    per_key = (
        keyed.where(F.col("my_lookup_key").isNotNull() & (F.col("my_lookup_key") != ""))
        .groupBy("my_lookup_key")
        .agg(F.sum("report_ids").cast("long").alias("report_ids"), F.sum("plays").cast("long").alias("plays"))
    )
    ranked = top_n(
        per_key,
        [F.col("plays").desc(), F.col("report_ids").desc(), F.col("my_lookup_key").asc()],
        n,
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "my_lookup_key", "report_ids", "plays")


def writer_play_totals(lines: DataFrame, song_tokens: DataFrame) -> DataFrame:
    """Plays, ids and songs per catalog writer token, a line counting once per writer."""
    matched = lines.where(F.col("database_song_code").isNotNull()).select(
        ID, "database_song_code", "play_count"
    )
    tokens = song_tokens.select(F.col("database_song_code").alias("_code"), "writer_token")
    joined = matched.join(tokens, matched["database_song_code"] == tokens["_code"])
    return joined.groupBy("writer_token").agg(
        positive_sum("play_count").alias("plays"),
        F.count(F.lit(1)).alias("report_ids"),
        F.countDistinct("database_song_code").alias("songs"),
    )


def song_tokens(catalog: DataFrame) -> DataFrame:
    """Distinct (code, writer token) pairs of the catalog."""
    return (
        catalog.where(F.col("database_song_writers").isNotNull())
        .select("database_song_code", F.explode(text.writer_tokens("database_song_writers")).alias("writer_token"))
        .distinct()
    )


def writer_token_index(catalog: DataFrame) -> DataFrame:
    """Inverted index: every writer token with the sorted codes that carry it."""
    return (
        song_tokens(catalog)
        .groupBy("writer_token")
        .agg(
            F.count(F.lit(1)).alias("codes"),
            F.array_sort(F.collect_list("database_song_code")).alias("codes_list"),
        )
    )


def build_title_index(catalog: DataFrame) -> DataFrame:
    """A key-to-code index made from catalog titles by our own key rules."""
    return (
        catalog.where(F.col("database_song_title").isNotNull())
        .select(text.title_key("database_song_title").alias("key"), "database_song_code")
        .groupBy("key", "database_song_code")
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
    )


def daily_report_volume(reports: DataFrame) -> DataFrame:
    """Lines, distinct ids and plays per UTC day of arrival."""
    return (
        reports.groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("report_rows"),
            F.countDistinct(ID).alias("distinct_ids"),
            positive_sum("play_count").alias("plays"),
        )
    )


LATE_AFTER_SECONDS = 7 * 24 * 3600


def late_arrival_profile(reports: DataFrame) -> DataFrame:
    """Per licensee: lines, lines arriving over a week after the play, worst delay."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("played_at")
    return reports.groupBy("licensee").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.when(delay_micros > LATE_AFTER_SECONDS * _MICROS_PER_SECOND, 1)).alias("late_rows"),
        F.max(floor_div(delay_micros, _MICROS_PER_SECOND)).alias("max_delay_seconds"),
    )


def licensee_key_drift(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per licensee and month of arrival, how many titled lines hit no index key.

    Lines are counted per title first, so the key rules and the index join
    run once per title, month and licensee.
    """
    month = F.trunc(utc_date("received_at"), "month")
    titles = reports.where(F.col("input_title").isNotNull()).groupBy("licensee", month.alias("month"), "input_title").agg(
        F.count(F.lit(1)).alias("_rows"))
    keyed = titles.withColumn("_key", text.title_key("input_title"))
    index = lookup.select(text.repair_lookup_codes("lookup_key").alias("_known")).where("_known IS NOT NULL").distinct()
    missed = F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0)
    months = keyed.join(index, F.col("_key").eqNullSafe(F.col("_known")), "left").groupBy("licensee", "month").agg(
        F.sum("_rows").alias("titled_rows"), F.sum(missed).alias("missed_rows")
    ).withColumn("miss_rate", F.col("missed_rows") / F.col("titled_rows"))
    earlier = F.lag("miss_rate").over(Window.partitionBy("licensee").orderBy("month"))
    return months.withColumn("previous_miss_rate", earlier)
