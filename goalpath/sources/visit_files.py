"""Visit files: headerless tab-separated lines in two column layouts.

Lines arrive as rows ``(file_name, line_no, line)``.  The merchant is the
second segment of the file name, and the merchant's layout (22 or 26 fields)
comes from the merchants table.  NULL is written ``\\N``; backslash, tab and
newline inside values are escaped.  Malformed lines are quarantined with a
reason instead of failing the load.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goalpath.operators.sequence import rank_within, spread
from goalpath.schema import EVENT_FIELDS
from goalpath.storage import cut_lineage, join_path, new_run_dir, publish_files

# Field order of the 22-field visit file layout.
LAYOUT_22 = [
    "uid", "start_time", "ip_address", "user_agent", "referrer", "visit_id", "url", "etype",
    "log_time", "is_conversion", "element", "element_txt", "css_class", "path", "title", "img_src",
    "label", "href", "start_hc", "ref_domain", "landing_url", "name_attr",
]
# Field order of the 26-field visit file layout.
LAYOUT_26 = [
    "uid", "start_time", "visit_id", "etype", "url", "is_conversion", "referrer", "ip_address",
    "user_agent", "element", "element_txt", "css_class", "path", "log_time", "title", "ref_domain",
    "img_src", "label", "start_hc", "href", "landing_url", "name_attr", "time_period", "input_type",
    "value_attr", "hc",
]
LAYOUTS = {22: LAYOUT_22, 26: LAYOUT_26}

NULL_TOKEN = "\\N"

LOADED_COLUMNS = ["file_name", "line_no", "merchant"] + [n for n, _ in EVENT_FIELDS if n != "merchant"]


def unescape(field: Column) -> Column:
    """``\\N`` to NULL; ``\\\\``, ``\\t``, ``\\n`` to backslash, tab and newline."""
    # between escaped backslashes, every other backslash starts an escape of its own
    parts = F.transform(
        F.split(field, r"\\\\", -1),
        lambda part: F.replace(F.replace(part, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")),
    )
    return F.when(field == NULL_TOKEN, F.lit(None).cast("string")).otherwise(F.array_join(parts, "\\"))


def escape(value: Column) -> Column:
    """The inverse of :func:`unescape`: NULL as ``\\N``, other values on one line without tabs."""
    text = value.cast("string")
    for raw, written in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n")):
        text = F.replace(text, F.lit(raw), F.lit(written))
    return F.coalesce(text, F.lit(NULL_TOKEN))


def format_visit_lines(events: DataFrame, merchants: DataFrame) -> DataFrame:
    """Adds ``file_name`` and ``line``, which :func:`load_visit_files` reads back, to event rows.

    A merchant's events of one UTC day belong in one file, in the merchant's
    layout.  Events of unknown merchants or without ``log_time`` are left out.
    """
    layouts = merchants.select("merchant", F.col("file_layout").cast("int").alias("_layout"))
    rows = events.join(F.broadcast(layouts), "merchant").where(F.col("log_time").isNotNull())
    line = F.lit(None).cast("string")
    for width, fields in LAYOUTS.items():
        line = F.when(F.col("_layout") == width, F.concat_ws("\t", *[escape(F.col(f)) for f in fields])).otherwise(line)
    day = F.date_format(F.date_from_unix_date(F.floor(F.col("log_time") / 86_400_000).cast("int")), "yyyyMMdd")
    name = F.concat(F.lit("incoming/"), F.col("merchant"), F.lit("/visits_"), day, F.lit(".tsv"))
    return rows.withColumns({"file_name": name, "line": line}).drop("_layout").where(F.col("line").isNotNull())


def write_visit_lines(lines: DataFrame, root: str, order: list[str]) -> None:
    """Write each ``file_name`` of ``lines`` as one file under ``root``, its lines in the given order.

    Files are spread over more tasks the more lines there are, as a task sorts all lines that it gets.
    """
    spark = lines.sparkSession
    folder = new_run_dir(spark, "visit-files")
    placed = spread(lines, "file_name").sortWithinPartitions("file_name", *order)
    placed.select("file_name", "line").write.partitionBy("file_name").text(folder, lineSep="\n")
    publish_files(spark, folder, root)


def _valid_number(field: Column, dtype: T.DataType) -> Column:
    """``\\N`` or a decimal integer that fits the column type."""
    typed = F.when(field.rlike(r"^-?[0-9]+$"), field.try_cast(dtype))
    return (field == NULL_TOKEN) | typed.isNotNull()


def parse_visit_lines(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Split, validate and type every distinct line; adds ``_reason`` (NULL when loaded).

    Re-delivered files repeat ``(file_name, line_no)`` with the same line and
    are kept once.
    """
    layouts = merchants.select("merchant", F.col("file_layout").cast("int").alias("_layout"))
    rows = lines.dropDuplicates(["file_name", "line_no"]).withColumn(
        "merchant", F.try_element_at(F.split(F.col("file_name"), "/"), F.lit(2))
    ).join(F.broadcast(layouts), "merchant", "left")
    rows = rows.withColumn("_f", F.split(F.col("line"), "\t", -1))

    typed: dict[str, Column] = {}
    checks: list[Column] = []
    for name, dtype in EVENT_FIELDS:
        if name == "merchant":
            continue
        per_layout = []
        for width, order in LAYOUTS.items():
            if name in order:
                per_layout.append((width, F.try_element_at(F.col("_f"), F.lit(order.index(name) + 1))))
        raw = F.lit(None).cast("string")
        for width, value in per_layout:
            raw = F.when(F.col("_layout") == width, value).otherwise(raw)
        if isinstance(dtype, T.StringType):
            typed[name] = unescape(raw)
        else:
            ok = raw.isNull() | _valid_number(raw, dtype)
            checks.append(ok)
            typed[name] = F.when(raw != NULL_TOKEN, raw.try_cast(dtype)).cast(dtype)
    numbers_ok = F.lit(True)
    for c in checks:
        numbers_ok = numbers_ok & c
    reason = (
        F.when(F.col("_layout").isNull(), F.lit("unknown_merchant"))
        .when(F.size("_f") != F.col("_layout"), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return rows.withColumn("_reason", reason).withColumns(typed)


def load_visit_files(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Loaded rows in the canonical event schema, keyed by ``(file_name, line_no)``."""
    parsed = parse_visit_lines(spread(lines, "file_name", "line_no"), merchants)
    return parsed.where(F.col("_reason").isNull()).select(*LOADED_COLUMNS)


def quarantined_lines(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Lines that were not loaded, with the first failing check as ``reason``."""
    parsed = parse_visit_lines(spread(lines, "file_name", "line_no"), merchants)
    return parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )


def append_visit_files(lines: DataFrame, merchants: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Append newly loaded lines to the event table and quarantine the rest.

    Lines whose ``(file_name, line_no)`` is already in the event table or in
    quarantine are skipped, so a re-delivered file adds nothing to either.
    """
    parsed = parse_visit_lines(spread(lines, "file_name", "line_no"), merchants)
    loaded = parsed.where(F.col("_reason").isNull()).select(*LOADED_COLUMNS)
    rejected = parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    _without_known(loaded, events_path).write.mode("append").parquet(events_path)
    _without_known(rejected, quarantine_path).write.mode("append").parquet(quarantine_path)


def _without_known(rows: DataFrame, path: str) -> DataFrame:
    """The rows whose line is not in the table at ``path`` yet, if there is one."""
    try:
        existing = rows.sparkSession.read.parquet(path).select("file_name", "line_no")
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return rows
    return rows.join(existing, ["file_name", "line_no"], "left_anti")


def read_visit_lines(
    spark: SparkSession, paths: str | list[str], root: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Raw lines of visit files as ``(file_name, line_no, line)``.

    ``file_name`` is the path relative to ``root`` (``incoming/<merchant>/...``)
    and ``line_no`` the 1-based line number within the file, numbered with a
    distributed ordered scan so a very large file is not one task.  Files that
    are not in UTF-8 need their ``encoding``, such as ``ISO-8859-1``.
    """
    # a file may be read as several splits packed into partitions in any
    # order; within one split rows keep file order, so (split start, row id)
    # orders a file's lines
    value = F.col("value")
    # only a newline ends a line: other control characters are data
    raw = spark.read.text(paths, lineSep="\n").select(
        (value if encoding == "UTF-8" else F.decode(value.cast("binary"), encoding)).alias("line"),
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    prefix = re.sub("^file:(//)?", "", root).rstrip("/") + "/"
    named = raw.withColumn(
        "file_name",
        F.regexp_replace(F.regexp_replace(F.col("_uri"), r"^file:(//)?", ""), "^" + re.escape(prefix), ""),
    )
    numbered = rank_within(named, ["file_name"], [F.col("_block"), F.col("_pos")], "line_no")
    return numbered.select("file_name", F.col("line_no").cast("long"), "line")


def load_visit_folder(spark: SparkSession, root: str, merchants: DataFrame, target: str, encoding: str = "UTF-8") -> DataFrame:
    """Load all files ``root/incoming/<merchant>/<file>`` and return the event table.

    Rows are appended to ``target/events``, malformed lines with their reason to
    ``target/quarantine``; lines that either already holds are skipped.
    """
    lines = cut_lineage(read_visit_lines(spark, join_path(root, "incoming", "*", "*"), root, encoding), "visit-lines")
    events = join_path(target, "events")
    append_visit_files(lines, merchants, events, join_path(target, "quarantine"))
    return spark.read.parquet(events).select(*[c for c in LOADED_COLUMNS if c != "line_no"])
