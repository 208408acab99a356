"""Scoring candidates and choosing each report id's best song.

The winner of an id is the first of its candidates by (writer score
descending, title distance, song code, arrival, report title, catalog title,
catalog writers).  Choosing it is an arg-min aggregate per id, which Spark
computes partially on every map task before the shuffle, so an id or a key
holding a large share of the candidates never lands whole on one reducer.
Because the arg-min is associative, previous winners can be merged with new
candidates exactly (see :func:`merge_winners`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuelink.functions import text
from cuelink.operators import skew
from cuelink.operators.blocking import candidate_songs, keyed_reports, line_hot_keys
from cuelink.operators.frames import asc, desc, first_of, materialize, pick_first, positive_sum, top_n_per_group
from cuelink.operators.quality import lookup_key_codes
from cuelink.sources.schemas import BEST_MATCH_COLUMNS, ID
from cuelink.sources.tables import POSITION

# The order that makes a candidate an id's winner.
WINNER_ORDER = (
    desc("similarity"),
    asc("distance"),
    asc("database_song_code"),
    asc("received_at"),
    asc("input_title"),
    asc("database_song_title"),
    asc("database_song_writers"),
)

# The terms that decide an id's song; the others choose among its lines and catalog rows.
SONG_ORDER = WINNER_ORDER[:3]

# What a winner carries beyond the published columns: its arrival (for exact
# merges) and, where the lines have them, the report row's writers (for
# explanations) and its position (for delivering in input order).
_WINNER_EXTRA = ("input_writers", POSITION)


def winner_columns(df: DataFrame) -> list[str]:
    """Columns a winner carries besides the id."""
    return [c for c in BEST_MATCH_COLUMNS if c != ID] + ["received_at"] + [c for c in _WINNER_EXTRA if c in df.columns]


def scored_candidates(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (report line, candidate song) pair with its similarity and distance.

    Lines meet the scored candidates of their title and writers; a line
    without a hit keeps one empty candidate, which scores 0 and distance 999
    by the NULL rules.
    """
    cols = [ID, "received_at", *([POSITION] if POSITION in reports.columns else [])]
    return on_lines(reports.select(*cols, *_PROBE), scored_probes(reports, lookup, catalog))


def pick_winners(scored: DataFrame) -> DataFrame:
    """One winner per id from scored candidates (or from earlier winners)."""
    return pick_first(scored, [ID], WINNER_ORDER, winner_columns(scored))


# The order among the candidates of one report line: the terms of
# WINNER_ORDER that vary between its candidates.
PROBE_ORDER = (
    desc("similarity"),
    asc("distance"),
    asc("database_song_code"),
    asc("database_song_title"),
    asc("database_song_writers"),
)
_PROBE = ("input_title", "input_writers")
_SONG = ("database_song_code", "database_song_title", "database_song_writers")
_PROBE_KEEP = (*_SONG, "similarity", "distance")
# The columns that tell title and writers pairs apart, with those that their candidates were joined on.
_PROBE_GROUP = ("my_lookup_key", skew.SALT, *_PROBE)


def scored_probes(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct (title, writers) of the report lines with each of its candidate songs, scored.

    A line's candidates and their scores depend only on its title (through
    the key) and its writers.  Deduplicating first collapses a title sent a
    million times to its distinct writer spellings, on the map side, before
    the key join; keys, writer scores and edit distances are computed once
    per distinct pair.
    """
    probes = materialize(reports.where(F.col(ID).isNotNull()).select(*_PROBE).distinct().withColumns(
        {
            "my_lookup_key": text.title_key("input_title"),
            "cleaned_writers": text.clean_input_writers("input_writers"),
        }
    ))
    per_key = probes.groupBy(F.col("my_lookup_key").alias("key")).agg(F.count(F.lit(1)).alias("report_rows"))
    hot = skew.hot_keys(per_key, lookup_key_codes(lookup))
    songs = candidate_songs(lookup, catalog)
    return skew.salted_key_join(probes, songs, "my_lookup_key", "lookup_key", hot, _PROBE, keep_salt=True).withColumns(
        {
            "similarity": text.writer_score("cleaned_writers", "writer_tokens"),
            "distance": text.title_distance("input_title", "database_song_title"),
        }
    )


def _probe_digest() -> Column:
    """128 bits that stand for a line's title and writers, NULLs told from empty text."""
    size = F.coalesce(F.length("input_title"), F.lit(-1))
    return F.unhex(F.md5(F.concat_ws(":", size, "input_title", "input_writers")))


def on_lines(lines: DataFrame, per_probe: DataFrame) -> DataFrame:
    """Report lines (non-NULL id) with what was found for their title and writers, NULLs equal.

    The lines meet it by a digest, so the texts are shuffled once per distinct
    pair and not once per line.  A pair holding a large share of the lines is
    split by adaptive execution.
    """
    lines = lines.where(F.col(ID).isNotNull()).withColumn("_probe", _probe_digest()).drop(*_PROBE)
    return lines.join(per_probe.withColumn("_probe", _probe_digest()), "_probe").drop("_probe", skew.SALT)


def probe_bests(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """The best candidate of every distinct (title, writers) of the report lines.

    Also tells whether the key hit the index (hit) and how many candidates
    have a catalog row (candidates_with_song).
    """
    pairs = scored_probes(reports, lookup, catalog)
    return pick_first(pairs, _PROBE_GROUP, PROBE_ORDER, list(_PROBE_KEEP), [
        F.max(F.col("lookup_song_code").isNotNull()).alias("hit"),
        F.count("database_song_code").alias("candidates_with_song"),
    ])


def leading_candidates(
    reports: DataFrame, lookup: DataFrame, catalog: DataFrame, order: tuple[Column, ...]
) -> DataFrame:
    """Every candidate of an id that none of the id's candidates precedes by ``order``.

    One row per line spelling (title, writers) and song, with the spelling's
    earliest arrival.  Only the leading candidates of each spelling are
    joined to the ids.
    """

    def leading(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
        place = F.rank().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")

    per_probe = leading(scored_probes(reports, lookup, catalog), _PROBE_GROUP)
    lines = reports.groupBy(ID, *_PROBE).agg(F.min("received_at").alias("received_at"))
    return leading(on_lines(lines, per_probe.select("my_lookup_key", *_PROBE, *_PROBE_KEEP)), (ID,))


def line_bests(
    reports: DataFrame, lookup: DataFrame, catalog: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every report line (non-NULL id) with its best candidate song."""
    cols = [ID, "input_title", "input_writers", "received_at", *carry]
    if POSITION in reports.columns:
        cols.append(POSITION)
    return on_lines(reports.select(*cols), probe_bests(reports, lookup, catalog))


def winners(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best-match winners with the extra columns of the winning report row.

    Equal to picking over every (line, candidate) pair, because the terms
    that order candidates across lines (arrival, report title) are constant
    within a line.
    """
    return pick_winners(line_bests(reports, lookup, catalog).drop("input_writers"))


def winners_from_all_pairs(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """The same winners picked over every (line, candidate) pair; a check of :func:`winners`."""
    return pick_winners(scored_candidates(reports, lookup, catalog))


def best_match(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each report id, the one catalog song that matches it best."""
    return winners(reports, lookup, catalog).select(*BEST_MATCH_COLUMNS)


def merge_winners(previous: DataFrame, scored_new: DataFrame) -> DataFrame:
    """Winners over old and new lines, from old winners and new candidates only.

    The winner of an id is a minimum over its candidates, so the minimum of
    (old winner, new candidates) equals the winner over all its lines; old
    lines never need to be read again.
    """
    keep = winner_columns(previous)
    cols = [ID, *keep]
    return pick_winners(previous.select(*cols).unionByName(scored_new.select(*cols)))


def merge_new_lines(previous: DataFrame, reports_new: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Winners after new report lines arrive, from old winners and the new lines."""
    return merge_winners(previous, line_bests(reports_new, lookup, catalog))


def song_changes(reports: DataFrame, lookup: DataFrame, catalog: DataFrame, earlier: Column) -> DataFrame:
    """(id, old, new) of every id with an earlier line: its song's code and similarity by those lines and by all."""
    lines = line_bests(reports, lookup, catalog)
    keep = ["database_song_code", "similarity"]
    return lines.groupBy(ID).agg(
        first_of(lines, SONG_ORDER, keep, among=earlier).alias("old"),
        first_of(lines, SONG_ORDER, keep).alias("new"),
        F.max(F.coalesce(earlier, F.lit(False))).alias("_known"),
    ).where("_known").drop("_known")


def writer_scores(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """The writer score of every candidate pair that has a catalog row.

    Only (id, key, writers) matter, so lines are deduplicated to those
    before the key join, and songs to (key, code, writers) with their
    tokens.  A pair can come twice only from an id that reported the same
    writers under several keys, so only the pairs of those are deduplicated.
    """
    same_writers = Window.partitionBy(ID, "input_writers")
    several = F.min("my_lookup_key").over(same_writers) != F.max("my_lookup_key").over(same_writers)
    lines = (
        keyed_reports(reports.select(ID, "input_title", "input_writers"))
        .select(ID, "my_lookup_key", "input_writers")
        .distinct()
        .withColumn("_several", F.coalesce(several, F.lit(False)))
        .withColumn("cleaned_writers", text.clean_input_writers("input_writers"))
    )
    songs = (
        candidate_songs(lookup, catalog)
        .where(F.col("database_song_code").isNotNull())
        .select("lookup_key", "database_song_code", "database_song_writers", "writer_tokens")
        .distinct()
    )
    hot = line_hot_keys(reports, lookup)

    def scored(own: DataFrame) -> DataFrame:
        pairs = skew.salted_key_join(own, songs, "my_lookup_key", "lookup_key", hot, [ID, "input_writers"], how="inner")
        return pairs.select(
            ID,
            "database_song_code",
            "input_writers",
            "database_song_writers",
            text.writer_score("cleaned_writers", "writer_tokens").alias("similarity"),
        )

    return scored(lines.where(~F.col("_several"))).unionByName(scored(lines.where("_several")).distinct())


def title_distances(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """The title edit distance of every candidate pair that has a catalog row."""
    lines = keyed_reports(reports.select(ID, "input_title").distinct())
    songs = (
        candidate_songs(lookup, catalog)
        .where(F.col("database_song_code").isNotNull())
        .select("lookup_key", "database_song_code", "database_song_title")
        .distinct()
    )
    pairs = skew.salted_key_join(
        lines, songs, "my_lookup_key", "lookup_key", line_hot_keys(reports, lookup), [ID, "input_title"], how="inner"
    )
    distance = text.title_distance("input_title", "database_song_title")
    # A title has one key, and both sides are distinct: no pair comes twice.
    return pairs.select(ID, "database_song_code", "input_title", "database_song_title", distance.alias("distance"))


def top_scored_candidates(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every candidate song with an id's highest writer score, however far its title is.

    The song that :func:`best_match` chooses is one of them.  An id whose
    lines hit nothing keeps one empty candidate per title.
    """
    top = leading_candidates(reports, lookup, catalog, (F.desc("similarity"),))
    return top.select(
        ID, "input_title", "my_lookup_key", *_SONG, F.col("similarity").alias("max_similarity")
    ).distinct()


def tied_songs(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """An id's candidates with its highest similarity and, among those, its lowest distance."""
    return leading_candidates(reports, lookup, catalog, (F.desc("similarity"), F.asc("distance")))


def ambiguous_matches(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids whose winner ties with another song on similarity and distance.

    The winner's code is the least of the tied codes.
    """
    tied = tied_songs(reports, lookup, catalog).groupBy(ID, "similarity", "distance").agg(
        F.countDistinct("database_song_code").alias("tied_codes"),
        F.min("database_song_code").alias("database_song_code"),
    )
    return tied.where(F.col("tied_codes") >= 2).select(
        ID, "database_song_code", "similarity", "distance", "tied_codes"
    )


def tied_candidates(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every song an ambiguous id's winner was chosen from, the winner marked.

    Each distinct song of an id keeps its earliest line, which is what the
    winner order compares after the code.
    """
    songs = pick_first(
        tied_songs(reports, lookup, catalog).where(F.col("database_song_code").isNotNull()),
        [ID, *_SONG, "similarity", "distance"], [asc("received_at"), asc("input_title")], ["received_at", "input_title"],
    )
    per_id = Window.partitionBy(ID)
    order = [F.col(t.expr).asc_nulls_last() for t in WINNER_ORDER[2:]]
    marked = songs.select(
        ID, *_SONG, "similarity", "distance", (F.row_number().over(per_id.orderBy(*order)) == 1).alias("chosen"),
        (F.min("database_song_code").over(per_id) != F.max("database_song_code").over(per_id)).alias("_tie"),
    )
    return marked.where("_tie").drop("_tie")


def match_margin(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """How far each matched id's winner is ahead of the best candidate of another song.

    The NULL code can sit between the winner and the runner-up, so the first
    three codes of an id are enough.  Each of them is among the first three of
    one of the id's title and writer spellings, so only those meet the ids.
    """
    order = [F.desc("similarity"), F.asc("distance"), F.col("database_song_code").asc_nulls_last()]
    keep = ["similarity", "distance"]
    scored = scored_probes(reports, lookup, catalog)
    per_probe = pick_first(scored, [*_PROBE_GROUP, "database_song_code"], PROBE_ORDER[:2], keep)
    lines = reports.select(ID, *_PROBE).distinct()
    found = on_lines(lines, top_n_per_group(per_probe, _PROBE_GROUP, order, 3, "_rn").drop("_rn"))
    per_code = pick_first(found, [ID, "database_song_code"], PROBE_ORDER[:2], keep)
    top3 = top_n_per_group(per_code, [ID], order, 3, "_rn")
    ranked = top3.groupBy(ID).agg(
        F.min(F.when(F.col("_rn") == 1, F.struct("database_song_code", "similarity", "distance"))).alias("w"),
        F.min(
            F.when(
                (F.col("_rn") > 1) & F.col("database_song_code").isNotNull(),
                F.struct(F.col("_rn"), "database_song_code", "similarity", "distance"),
            )
        ).alias("r"),
    )
    return ranked.where(F.col("w.database_song_code").isNotNull()).select(
        ID,
        F.col("w.database_song_code").alias("database_song_code"),
        F.col("r.database_song_code").alias("runner_up_code"),
        (F.col("w.similarity") - F.col("r.similarity")).alias("similarity_gap"),
        (F.col("r.distance") - F.col("w.distance")).alias("distance_gap"),
    )


def writer_match_explain(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each winner's writer score, token by token: found or not, and its points."""
    win = pick_winners(line_bests(reports, lookup, catalog)).where(
        F.col("database_song_writers").isNotNull() & F.col("input_writers").isNotNull()
    )
    cleaned = text.clean_input_writers("input_writers")
    exploded = win.select(
        ID,
        "database_song_code",
        cleaned.alias("_cleaned"),
        F.explode(text.writer_tokens("database_song_writers")).alias("writer_token"),
    )
    return exploded.select(
        ID,
        "database_song_code",
        "writer_token",
        F.col("_cleaned").contains(F.col("writer_token")).alias("hit"),
        text.token_points("_cleaned", "writer_token").alias("points"),
    )


def unmatched_reports(reports: DataFrame, lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids that got no catalog song, why, and how many lines and plays they carry.

    ``no_key``: every line of the id has a NULL title; ``no_candidate``: no
    index key equals any of its keys; ``not_in_catalog``: candidate codes
    exist but none has a catalog row.
    """
    win = pick_winners_with(line_bests(reports, lookup, catalog), [F.max("hit").alias("_hit")])
    lines = (
        reports.where(F.col(ID).isNotNull())
        .groupBy(F.col(ID).alias("_lid"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            positive_sum("play_count").alias("plays"),
            F.max(F.col("input_title").isNotNull()).alias("_titled"),
        )
    )
    missing = win.where(F.col("database_song_code").isNull())
    joined = missing.join(lines, missing[ID] == lines["_lid"])
    reason = (
        F.when(~F.col("_titled"), "no_key")
        .when(~F.col("_hit"), "no_candidate")
        .otherwise("not_in_catalog")
    )
    return joined.select(ID, "my_lookup_key", reason.alias("reason"), "rows", "plays")


def pick_winners_with(scored: DataFrame, extra) -> DataFrame:
    """Winners plus extra per-id aggregates computed in the same pass."""
    return pick_first(scored, [ID], WINNER_ORDER, winner_columns(scored), extra)
