"""Reading, conforming and writing the delivered tables.

Tables arrive as Parquet or as tab-separated text with a header.  Text is read
with every column as a string (no type inference, so ``007`` stays ``007``)
and then conformed to the table's schema.  Loaders take any DataFrame, so the
same rules apply whatever the source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuelink.functions.text import trim_spaces
from cuelink.session import shuffles_freed
from cuelink.sources import schemas

# Hidden column holding a row's position in its source: (file, row).
POSITION = "_input_position"

TABLE_NAMES = ("usage_reports", "title_lookup", "song_codes", "matched_sample")


class MissingColumnsError(ValueError):
    """A delivered table lacks a column the linkage needs."""


def _is_text_path(path: str) -> bool:
    lowered = path.rstrip("/").lower()
    return lowered.endswith((".tsv", ".csv", ".txt"))


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated text with a header; every column is a string.

    A blank header cell arrives as ``_c<position>``.  Ragged rows are padded
    with NULL or cut, as Spark's permissive mode does.
    """
    return (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def with_position(df: DataFrame, text_source: bool = False) -> DataFrame:
    """Tag each row with its position in the source, right after the scan.

    Parquet exposes the row index of each file; for text, an increasing id
    taken straight after the scan follows file offsets within each file.
    """
    row = F.monotonically_increasing_id() if text_source else F.col("_metadata.row_index")
    return df.withColumn(POSITION, F.struct(F.col("_metadata.file_path").alias("file"), row.alias("row")))


def read_table(
    spark: SparkSession, path: str, fmt: str | None = None, position: bool = False
) -> DataFrame:
    """Read one delivered table from Parquet or tab-separated text."""
    fmt = fmt or ("tsv" if _is_text_path(path) else "parquet")
    df = read_tsv(spark, path) if fmt == "tsv" else spark.read.parquet(path)
    return with_position(df, text_source=fmt == "tsv") if position else df


def table_path(root: str, name: str) -> str:
    """Location of a delivered table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {missing}")


def trim_all_cells(df: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """Strip U+0020 at both ends of every string cell, in one projection.

    Non-string columns pass unchanged; an all-space cell becomes ''.
    """
    chosen = set(only) if only is not None else None
    cols: list[Column] = []
    for field in df.schema.fields:
        name = field.name
        if isinstance(field.dataType, T.StringType) and (chosen is None or name in chosen):
            cols.append(trim_spaces(F.col(f"`{name}`")).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the schema's columns to their types; extra columns pass through.

    Text read without inference carries timestamps and numbers as strings;
    a value that does not parse becomes NULL (for validation to set aside)
    instead of failing the job.  Parquet already has the types, so the
    casts vanish from the plan.
    """
    cols = []
    wanted = {f.name: f.dataType for f in schema.fields}
    for name in df.columns:
        if name in wanted and df.schema[name].dataType != wanted[name]:
            cols.append(F.col(name).try_cast(wanted[name]).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def load_usage_reports(df: DataFrame) -> DataFrame:
    """Report lines: check the required columns, bind types, trim text cells."""
    require_columns(df, schemas.USAGE_REPORTS_REQUIRED, "usage_reports")
    return trim_all_cells(conform(df, schemas.USAGE_REPORTS))


def load_title_lookup(df: DataFrame) -> DataFrame:
    """The title index, with its code and writer columns renamed away from the catalog's."""
    renamed = df.withColumnsRenamed(dict(schemas.TITLE_LOOKUP_RENAMES))
    require_columns(renamed, schemas.TITLE_LOOKUP_REQUIRED, "title_lookup")
    if "usage_count" not in renamed.columns:
        renamed = renamed.withColumn("usage_count", F.lit(None).cast("string"))
    cols = [F.col(c).cast("string").alias(c) for c in schemas.TITLE_LOOKUP_COLUMNS]
    extra = [F.col(f"`{c}`") for c in renamed.columns if c not in schemas.TITLE_LOOKUP_COLUMNS and c != POSITION]
    return trim_all_cells(renamed.select(*cols, *extra))


def load_song_codes(df: DataFrame) -> DataFrame:
    """The song catalog, codes kept as text with their leading ``1`` and zeros."""
    require_columns(df, schemas.SONG_CODES_REQUIRED, "song_codes")
    return trim_all_cells(conform(df, schemas.SONG_CODES))


def load_matched_sample(df: DataFrame) -> DataFrame:
    """The hand-matched sample, its eight columns named by position with a suffix."""
    data_cols = [c for c in df.columns if c != POSITION]
    if len(data_cols) < len(schemas.MATCHED_SAMPLE_COLUMNS):
        raise MissingColumnsError(
            f"matched_sample: expected {len(schemas.MATCHED_SAMPLE_COLUMNS)} columns, "
            f"found {len(data_cols)}"
        )
    cols = [
        F.col(f"`{old}`").cast("string").alias(new)
        for old, new in zip(data_cols, schemas.MATCHED_SAMPLE_COLUMNS)
    ]
    return trim_all_cells(df.select(*cols))


LOADERS = {
    "usage_reports": load_usage_reports,
    "title_lookup": load_title_lookup,
    "song_codes": load_song_codes,
    "matched_sample": load_matched_sample,
}


def load_tables(
    spark: SparkSession,
    locations: Mapping[str, str],
    names: Iterable[str] = TABLE_NAMES,
    position: bool = False,
) -> dict[str, DataFrame]:
    """Read and load the named tables from their locations (Parquet or text).

    With ``position``, report lines carry their source position for
    delivering results in input order.
    """
    out = {}
    for name in names:
        raw = read_table(spark, locations[name], position=position and name == "usage_reports")
        out[name] = LOADERS[name](raw)
    return out


def delivered_locations(root: str) -> dict[str, str]:
    """Locations of the four tables stored as Parquet under one folder."""
    return {name: table_path(root, name) for name in TABLE_NAMES}


def write_tsv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace ``path`` with tab-separated text and a header.

    With ``single_file`` the rows go to one part file in the DataFrame's
    order; otherwise every partition writes its own file in parallel.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", "\t")
        .csv(path)
    )


def store_table(df: DataFrame, path: str, partition_by: Iterable[str] | None = None) -> DataFrame:
    """Replace ``path`` with ``df`` as Parquet and return the stored table.

    Reading the written table back cuts the lineage: later steps, and a
    rerun after an executor is lost, start from the files instead of
    recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that scans into fewer partitions than the session has cores.

    A small file of one row group scans as one task, and the key rules are
    CPU-heavy; a round-robin repartition lets every core work.  Tables that
    already scan into enough partitions, as any large input does, are left
    as they are and pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
