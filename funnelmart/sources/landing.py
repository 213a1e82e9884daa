"""Loading CSV exports that arrive as text lines into the typed raw tables.

Input is one row per line of each landing file (``file_name``, ``line_no``,
``line``). Each file is one CSV load: line 1 is its header, and every data line
is read by the positions that header gives. A line is accepted when its field
count equals the header's, every required field is present and every value
parses; otherwise it goes to quarantine with its file, line number and reason.

Parsing is built from Catalyst expressions (regular expressions, ``try_cast``,
``try_to_timestamp``), so lines are parsed in parallel on the executors inside
generated code. The only shuffle pairs each data line with its file's header:
headers are 1 line in ~500, so adaptive execution broadcasts them when they are
small and falls back to a shuffle on ``file_name`` (no file is large) when
they are not.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelmart.functions import text
from funnelmart.schemas import RAW_SCHEMAS

HEADER, DATA, EMPTY = "header", "data", "empty"

LANDING_ROOT = "landing"


def kind_of(file_name: Column | str) -> Column:
    """The folder after ``landing/`` in a file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, rf"(?:^|/){LANDING_ROOT}/([^/]+)/", 1)


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the files of one kind (file name contains ``/<kind>/``)."""
    if kind not in RAW_SCHEMAS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {sorted(RAW_SCHEMAS)}")
    return lines.where(F.col("file_name").contains(f"/{kind}/"))


def _parse_value(field: T.StructField, raw: Column) -> Column:
    if isinstance(field.dataType, T.TimestampType):
        return text.parse_timestamp(raw)
    if isinstance(field.dataType, T.DateType):
        return text.parse_date(raw)
    if isinstance(field.dataType, T.DecimalType):
        return text.parse_decimal(raw, field.dataType.simpleString())
    return raw


def _reason(schema: T.StructType) -> Column:
    """First rule a data line breaks, or NULL when it is accepted."""
    header, fields = F.col("_header"), F.col("_fields")
    rules: list[tuple[Column, Column]] = [
        (header.isNull(), F.lit("no header line")),
    ]
    for f in schema.fields:
        rules.append((F.array_position(header, f.name) == 0, F.lit(f"header lacks {f.name}")))
    rules.append((F.size(fields) != F.size(header), F.lit("field count differs from header")))
    for f in schema.fields:
        raw, parsed = F.col(f"_raw_{f.name}"), F.col(f.name)
        if not f.nullable:
            rules.append((raw.isNull(), F.lit(f"missing {f.name}")))
        rules.append((raw.isNotNull() & parsed.isNull(), F.lit(f"bad {f.name}")))
    expr = None
    for cond, msg in rules:
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr


def parse_landing(lines: DataFrame, kind: str) -> DataFrame:
    """Every line of the kind's files, classified and parsed.

    Columns: ``line_id, file_name, line_no, role`` (header, data or empty),
    ``line`` (as received), the kind's typed columns and ``reason`` (NULL for an
    accepted data line, and for header and empty lines)."""
    return parse_lines(lines_of_kind(lines, kind), kind)


def parse_lines(lines: DataFrame, kind: str, headers: DataFrame | None = None) -> DataFrame:
    """:func:`parse_landing` for lines that are all of one kind, whatever their file's name.
    ``headers`` are the first lines, by default looked for among ``lines``."""
    schema = RAW_SCHEMAS[kind]
    parsed = _parsed(lines, schema.fields, headers).withColumn("reason", F.when(F.col("role") == DATA, _reason(schema)))
    return parsed.select("line_id", "file_name", "line_no", "role", "line", *schema.fieldNames(), "reason")


def _parsed(lines: DataFrame, fields: list[T.StructField], headers: DataFrame | None = None) -> DataFrame:
    """Lines with their role and, for data lines, the value of each field as written
    (``_raw_<name>``) and parsed. One scan reads the headers and one the lines."""
    rows = lines.select(
        "line_id", "file_name", "line_no", "line", text.strip_line_end("line").alias("_text"))
    first = lines.where(F.col("line_no") == 1) if headers is None else headers
    headers = first.select("file_name", text.split_fields(text.strip_bom(text.strip_line_end("line"))).alias("_header"))
    role = (F.when(F.col("line_no") == 1, F.lit(HEADER))
            .when(F.col("_text") == "", F.lit(EMPTY))
            .otherwise(F.lit(DATA)))
    data = rows.select("*", role.alias("role")).join(headers, "file_name", "left")
    data = data.select("*", F.when(F.col("role") == DATA, text.split_fields("_text")).alias("_fields"))
    data = data.select("*", *[
        F.get(F.col("_fields"), F.array_position(F.col("_header"), f.name) - 1).alias(f"_raw_{f.name}")
        for f in fields])
    return data.select("*", *[_parse_value(f, F.col(f"_raw_{f.name}")).alias(f.name) for f in fields])


@dataclass(frozen=True)
class LoadResult:
    """Accepted rows in the raw schema and the quarantined lines."""

    accepted: DataFrame
    quarantine: DataFrame


def split_load(parsed: DataFrame, kind: str) -> LoadResult:
    """Accepted rows (the kind's raw columns) and quarantine rows
    (``file_name, line_no, line_id, reason, line``) of :func:`parse_landing`."""
    schema = RAW_SCHEMAS[kind]
    data = parsed.where(F.col("role") == DATA)
    accepted = data.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields])
    quarantine = data.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line_id", "reason", "line")
    return LoadResult(accepted, quarantine)


def load_report(lines: DataFrame) -> DataFrame:
    """Per landing file: its kind, data lines, and how many were accepted or
    rejected (accepted + rejected = data_lines)."""
    of_kind = {k: F.col("file_name").contains(f"/{k}/") for k in RAW_SCHEMAS}
    fields = {f.name: f for schema in RAW_SCHEMAS.values() for f in schema.fields}
    reason = F.coalesce(*[F.when(here, _reason(RAW_SCHEMAS[k])) for k, here in of_kind.items()])
    every = _parsed(lines.where(reduce(or_, of_kind.values())), list(fields.values())).withColumn("reason", reason)
    is_data = F.col("role") == DATA
    report = every.groupBy("file_name").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("reason").isNull()).alias("accepted"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("rejected"),
    )
    return report.select("file_name", kind_of("file_name").alias("kind"),
                         "data_lines", "accepted", "rejected")


def _landing_name(path: Column) -> Column:
    """The path from its ``landing/`` folder on, or all of it where there is none."""
    name = F.regexp_extract(path, rf"^.*/({LANDING_ROOT}/[^/]+/.*)$", 1)
    return F.when(name == "", path).otherwise(name)


def lines_of_files(files: DataFrame) -> DataFrame:
    """One row per text line of whole files (``path``, ``text``), numbered from 1,
    with ``file_name`` the path from its ``landing/`` folder on (the whole path
    when there is none). Files carry no line ids, so ``line_id`` is NULL."""
    exploded = files.select(_landing_name(F.col("path")).alias("file_name"),
                            F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return exploded.select(F.lit(None).cast("bigint").alias("line_id"), "file_name",
                           (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` (any depth), numbered from 1 in each file.

    A large file is read in several blocks. Row ids rise by one from line to line
    within a block, so a line's number is its distance from the block's first line
    plus the lines of the blocks before."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
             .select(_landing_name(F.col("_metadata.file_path")).alias("file_name"),
                     F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("above", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    # Spark lists files and their blocks on the driver, so a row for each fits a broadcast. A
    # shuffle would put all lines of a block, or of a file, into one task.
    return lines.join(F.broadcast(blocks), ["path", "block"]).select(
        F.lit(None).cast("bigint").alias("line_id"), "file_name",
        (F.col("id") - F.col("first") + F.col("above") + 1).alias("line_no"), "line")


def parse_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """:func:`parse_lines` for the CSV files under ``path``, which are all of ``kind``
    whatever their names and folders."""
    lines = read_csv_files(spark, path)
    return parse_lines(lines, kind, F.broadcast(lines.where(F.col("line_no") == 1)))


def read_raw_csv(spark: SparkSession, path: str, kind: str) -> LoadResult:
    """Load the CSV files under ``path``, all of one kind, into its raw schema: the same
    header-driven parsing, acceptance rules and quarantine as landing lines."""
    return split_load(parse_files(spark, path, kind), kind)


def normalize_timestamps(lines: DataFrame) -> DataFrame:
    """Leading timestamp of every data line of marketing and product files,
    as written (``raw_ts``) and as a UTC instant cut to whole seconds
    (``event_ts``, NULL when the text is not an accepted form)."""
    events = lines.where(
        (F.col("file_name").contains("/marketing_events/") | F.col("file_name").contains("/product_events/"))
        & (F.col("line_no") > 1)
    )
    first = F.substring_index(text.strip_line_end("line"), ",", 1)
    raw_ts = text.strip_quotes(first)
    return events.select("line_id", raw_ts.alias("raw_ts")).select(
        "line_id", "raw_ts", text.parse_timestamp("raw_ts").alias("event_ts"))


# --- equivalent SQL (DuckDB) over landing_lines, for the tests -------------

_SQL_FIELDS = (r"""list_transform(regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1),"""
               r""" lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')"""
               r""" THEN replace(x[2:-2], '""', '"') ELSE x END, ''))""")
_SQL_TS = r"(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"


def _sql_timestamp(v: str) -> str:
    zone = f"regexp_extract({v}, '^{_SQL_TS}$', 4)"
    return (f"CASE WHEN regexp_full_match({v}, '{_SQL_TS}') THEN try_strptime("
            f"regexp_extract({v}, '^{_SQL_TS}$', 1) || ' ' || regexp_extract({v}, '^{_SQL_TS}$', 2) || "
            f"CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' ELSE {zone} END, '%Y-%m-%d %H:%M:%S%z') END")


def _sql_value(f: T.StructField, v: str) -> str:
    if isinstance(f.dataType, T.TimestampType):
        return _sql_timestamp(v)
    if isinstance(f.dataType, T.DateType):
        return rf"CASE WHEN regexp_full_match({v}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_cast({v} AS DATE) END"
    if isinstance(f.dataType, T.DecimalType):
        return (rf"CASE WHEN regexp_full_match({v}, '[+-]?(?:\d+(?:\.\d*)?|\.\d+)') "
                rf"THEN try_cast({v} AS DECIMAL(38,9)) END")
    return v


def parsed_landing_sql(kind: str) -> str:
    """DuckDB statement of :func:`parse_landing` for data lines: typed columns and
    an ``accepted`` flag."""
    schema = RAW_SCHEMAS[kind]
    raws = ", ".join(f"f[list_position(hdr, '{c.name}')] AS r_{c.name}" for c in schema.fields)
    typed = ", ".join(f"{_sql_value(c, 'r_' + c.name)} AS {c.name}" for c in schema.fields)
    checks = " AND ".join(
        [f"list_position(hdr, '{c.name}') IS NOT NULL" for c in schema.fields]
        + [f"r_{c.name} IS NOT NULL" for c in schema.fields if not c.nullable]
        + [f"(r_{c.name} IS NULL OR {c.name} IS NOT NULL)" for c in schema.fields]
    )
    return f"""
WITH l AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS t
  FROM landing_lines WHERE contains(file_name, '/{kind}/')),
h AS (SELECT file_name, {_SQL_FIELDS.format(text="regexp_replace(t, '^\\x{FEFF}', '')")} AS hdr
      FROM l WHERE line_no = 1),
d AS (SELECT l.line_id, l.file_name, h.hdr, {_SQL_FIELDS.format(text="t")} AS f
      FROM l LEFT JOIN h USING (file_name) WHERE l.line_no > 1 AND l.t <> ''),
r AS (SELECT line_id, file_name, hdr, f, {raws} FROM d),
p AS (SELECT *, {typed} FROM r)
SELECT *, coalesce(hdr IS NOT NULL AND len(f) = len(hdr) AND {checks}, false) AS accepted FROM p"""


def _load_sql(kind: str) -> str:
    cols = ", ".join(RAW_SCHEMAS[kind].fieldNames())
    return f"WITH parsed AS ({parsed_landing_sql(kind)})\nSELECT {cols} FROM parsed WHERE accepted"


LOAD_CUSTOMERS_CSV_SQL = _load_sql("customers")
LOAD_MARKETING_CSV_SQL = _load_sql("marketing_events")
LOAD_PRODUCT_CSV_SQL = _load_sql("product_events")

LOAD_REPORT_SQL = f"""
WITH parsed AS (
  SELECT file_name, accepted FROM ({parsed_landing_sql("customers")})
  UNION ALL SELECT file_name, accepted FROM ({parsed_landing_sql("marketing_events")})
  UNION ALL SELECT file_name, accepted FROM ({parsed_landing_sql("product_events")})),
files AS (
  SELECT DISTINCT file_name FROM landing_lines
  WHERE contains(file_name, '/customers/') OR contains(file_name, '/marketing_events/')
     OR contains(file_name, '/product_events/'))
SELECT files.file_name, regexp_extract(files.file_name, '(?:^|/)landing/([^/]+)/', 1) AS kind,
       count(parsed.file_name) AS data_lines,
       count(*) FILTER (WHERE parsed.accepted) AS accepted,
       count(*) FILTER (WHERE NOT parsed.accepted) AS rejected
FROM files LEFT JOIN parsed USING (file_name) GROUP BY files.file_name
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
WITH t AS (
  SELECT line_id, split_part(regexp_replace(line, '\\r$', ''), ',', 1) AS f FROM landing_lines
  WHERE (contains(file_name, '/marketing_events/') OR contains(file_name, '/product_events/'))
    AND line_no > 1),
r AS (SELECT line_id, CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                           THEN f[2:-2] ELSE f END AS raw_ts FROM t)
SELECT line_id, raw_ts, {_sql_timestamp("raw_ts")} AS event_ts FROM r
"""
