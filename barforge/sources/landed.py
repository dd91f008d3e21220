"""Landed candle CSV files: header resolution and line splitting.

Files land with different header spellings, cases and column orders. A file
is described by one ``feed_files`` row (its path and verbatim header line) and
its data lines by ``feed_lines`` rows. Headers are resolved per file, so two
files that order or spell their columns differently are each read correctly,
and then all lines are split and projected onto the same logical columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.numeric import strip_space
from barforge.operators.sequence import dense_rank_global

#: Accepted header names per logical column, in priority order (the first
#: one present wins). Matching ignores case and outer white space.
COLUMN_ALIASES: dict[str, list[str]] = {
    "epoch": ["unix", "timestamp_unix", "time"],
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close"],
    "base_volume": ["ETH_volume", "volume_eth", "volume (eth)", "volume"],
    "quote_volume": ["USD_volume", "volume_usd", "volume_usdt", "volume (usd)", "quote_volume"],
}

#: Logical columns a file must have to be read at all.
REQUIRED = ["epoch", "open", "high", "low", "close"]

LOGICAL = list(COLUMN_ALIASES)

#: One field of a CSV line and the comma before it. Only a quote at the start of a
#: field encloses it; any other quote is an ordinary character.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def header_names(header: Column) -> Column:
    """Header fields, trimmed and lower-cased, in file order."""
    return F.transform(F.split(header, ",", -1), lambda x: F.lower(strip_space(x)))


def _alias_position(names: Column, aliases: list[str]) -> Column:
    found = [F.nullif(F.array_position(names, F.lit(a.lower())), F.lit(0)) for a in aliases]
    return F.coalesce(*found).cast("int") if len(found) > 1 else found[0].cast("int")


def header_check(feed_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Resolve each file's header to 1-based positions of the logical columns.

    One row per file: ``<column>_pos`` is the position of the first alias
    present (NULL if none), ``missing`` lists absent required columns in order
    joined by commas (empty when none), and ``accepted`` is true when nothing
    required is missing. ``keep`` names extra file columns to carry along.
    """
    names = header_names(F.col("header"))
    cols = [F.col("file_id"), F.col("path")] + [F.col(k) for k in keep]
    for logical, aliases in COLUMN_ALIASES.items():
        cols.append(_alias_position(names, aliases).alias(f"{logical}_pos"))
    resolved = feed_files.select(*cols)
    missing = F.concat_ws(",", *[F.when(F.col(f"{c}_pos").isNull(), F.lit(c)) for c in REQUIRED])
    return resolved.withColumn("missing", missing).withColumn("accepted", F.col("missing") == "")


def rejected_files(checked: DataFrame) -> DataFrame:
    """Files that cannot be read, by path, with the required columns they lack."""
    return checked.where(~F.col("accepted")).select("file_id", "path", "missing")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields.

    One trailing carriage return is removed; commas inside double quotes are
    literal and a doubled quote inside quotes stands for one quote. Fields
    are not trimmed.
    """
    body = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    # Most lines hold no quote at all and take the plain split.
    fields = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_CSV_FIELD), F.lit(1))
    quoted = F.transform(fields, unquote)
    return F.when(F.instr(body, '"') > 0, quoted).otherwise(F.split(body, ",", -1))


def field_at(fields: Column, pos: Column) -> Column:
    """The field at a 1-based position; NULL when the position is NULL or past the end."""
    return F.when(pos.isNotNull(), F.get(fields, pos - 1))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan leaves half of the cores idle.

    Parquet splits only at row-group boundaries, so a few files with large row
    groups would be parsed on as many cores. What is shuffled here is one split
    for every second core at most; any larger input stays as it is read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < 2 * df.rdd.getNumPartitions() <= cores else df


def csv_multi_scan(feed_files: DataFrame, feed_lines: DataFrame, with_rank: bool = True) -> DataFrame:
    """All lines of accepted files as logical text fields with file rank and line order.

    Columns: ``symbol, file_id, line_no, file_rank, <logical>_text``. A later
    rank is a later file. Files are ranked by their path in byte order, among
    accepted files, unless ``feed_files`` brings a ``file_rank`` of its own.
    Without ``with_rank`` the column is left out, which saves ranking the files.
    Lines of rejected files are dropped here.
    """
    ranked = "file_rank" in feed_files.columns
    keep = ("symbol", "file_rank") if ranked else ("symbol",)
    files = header_check(feed_files, keep=keep).where(F.col("accepted"))
    if with_rank and not ranked:
        files = dense_rank_global(files, "path", "file_rank", at_most=feed_files.count())
    lines = spread(feed_lines.select("file_id", "line_no", "line"))
    fields = split_csv_line(F.col("line"))
    order = ["file_rank"] if with_rank else []
    texts = [field_at(F.col("_f"), F.col(f"{c}_pos")).alias(f"{c}_text") for c in LOGICAL]
    return lines.join(files, "file_id").withColumn("_f", fields).select("symbol", "file_id", "line_no", *order, *texts)
