"""History of customer records from daily customer files.

Accepted lines are logged with the day of their file, one log partition for each load.
Each load then works out anew the versions of the customers it names, from all their
logged records, so files may come in any order, and a file that comes again changes
nothing. Versions are kept as a change log too, so a load writes nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelmart.operators.facts import FIRST_TOUCH_SQL, PRODUCT_MILESTONES_SQL
from funnelmart.plans.loads import QUARANTINE_SCHEMA
from funnelmart.schemas import RAW_CUSTOMERS, STAGES
from funnelmart.session import new_work_dir
from funnelmart.sources import landing, store
from funnelmart.streaming import changelog

KIND = "customers"
ATTRIBUTES = ["created_date", "age_band", "residency", "segment"]
RECORDS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    *[T.StructField(f.name, f.dataType) for f in RAW_CUSTOMERS.fields],
])

VERSIONS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("versions", T.ArrayType(T.StructType([
        T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType()),
        *[RAW_CUSTOMERS[c] for c in ATTRIBUTES]]))),
])
COMPACT_EVERY = 32  # loads


def file_day(file_name: str = "file_name"):
    """The day in a path like ``customers/2026-01-03/part.csv``; NULL without one."""
    return F.regexp_extract(file_name, rf"(?:^|/){KIND}/(\d{{4}}-\d{{2}}-\d{{2}})/", 1).try_cast("date")


def record_versions(records: DataFrame) -> DataFrame:
    """Versions of each customer's record with the days they were valid.

    Of several records of a customer on one day the one with the greatest (file name, line
    number) counts. A record equal to the one before it starts no version."""
    daily = (records.groupBy("customer_id", "day")
             .agg(F.max_by(F.struct(*ATTRIBUTES), F.struct("file_name", "line_no")).alias("record")))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    changed = F.lag("day").over(by_day).isNull() | ~F.col("record").eqNullSafe(F.lag("record").over(by_day))
    return (daily.withColumn("changed", changed).where("changed")
            .select("customer_id", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), "record.*"))


def dated_records(lines: DataFrame) -> DataFrame:
    """Data lines of the customer files in ``lines``, parsed, with the day of their file.
    ``reason`` says why a line is rejected; lines whose file names no day are."""
    day = file_day()
    return (landing.parse_landing(lines, KIND).where(F.col("role") == landing.DATA).withColumn("day", day)
            .withColumn("reason", F.coalesce("reason", F.when(day.isNull(), F.lit("no day in the file's path")))))


def versions_of_files(lines: DataFrame) -> DataFrame:
    """Record versions from the customer files in ``lines`` alone, without a stored history."""
    return record_versions(dated_records(lines).where("reason IS NULL"))


def add_customer_files(spark: SparkSession, lines: DataFrame, root: str, load_id: int | None = None) -> DataFrame:
    """Bring the customer files in ``lines`` into the history under ``root`` and return it.

    A load takes the next free number. One that repeats an earlier load under its
    ``load_id`` replaces what that wrote. Rejected lines go to quarantine."""
    records, quarantine, history = (f"{root.rstrip('/')}/{name}" for name in ("records", "quarantine", "history"))
    for path, schema in ((records, RECORDS_SCHEMA), (quarantine, QUARANTINE_SCHEMA), (history, VERSIONS_SCHEMA)):
        changelog.ensure_log(spark, path, schema)
    if load_id is None:
        load_id = changelog.next_batch(spark, records, quarantine)
    work = new_work_dir(spark, "parsed-customers")
    parsed = dated_records(lines)
    store.replace_table(parsed, f"{work}/lines")
    parsed = store.stored(parsed, f"{work}/lines")
    accepted = parsed.where("reason IS NULL")
    touched = (changelog.read_batch(spark, records, RECORDS_SCHEMA, load_id).select("customer_id")
               .union(accepted.select("customer_id")).distinct())
    store.replace_table(touched, f"{work}/customers")
    touched = store.stored(touched, f"{work}/customers")
    changelog.append_batch(accepted.select(*RECORDS_SCHEMA.fieldNames()), records, load_id)
    changelog.append_batch(parsed.where("reason IS NOT NULL").select(*QUARANTINE_SCHEMA.fieldNames()), quarantine, load_id)
    known = changelog.read_all(spark, records, RECORDS_SCHEMA).join(touched, "customer_id", "left_semi")
    versions = (record_versions(known).groupBy("customer_id")
                .agg(F.collect_list(F.struct("valid_from", "valid_to", *ATTRIBUTES)).alias("versions")))
    number = changelog.next_batch(spark, history)
    changelog.append_batch(touched.join(versions, "customer_id", "left"), history, number)
    if (number + 1) % COMPACT_EVERY == 0:
        changelog.compact(spark, history, VERSIONS_SCHEMA, ["customer_id"], number)
    return read_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history: a row for each version of each customer's record."""
    current = changelog.read_current(spark, f"{root.rstrip('/')}/history", VERSIONS_SCHEMA, ["customer_id"])
    return current.select("customer_id", F.inline("versions"))


# Equivalent SQL (DuckDB) over landing_lines; line ids rise with file and line.
CUSTOMER_HISTORY_SQL = f"""
WITH parsed AS ({landing.parsed_landing_sql(KIND)}),
records AS (
  SELECT *, CAST(regexp_extract(file_name, 'customers/([0-9-]+)/', 1) AS DATE) AS day FROM parsed WHERE accepted
  QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY file_name DESC, line_id DESC) = 1),
marked AS (
  SELECT *, lag(day) OVER w IS NULL OR (created_date, age_band, residency, segment) IS DISTINCT FROM
         (lag(created_date) OVER w, lag(age_band) OVER w, lag(residency) OVER w, lag(segment) OVER w) AS changed
  FROM records WINDOW w AS (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, day AS valid_from, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to,
       created_date, age_band, residency, segment
FROM marked WHERE changed
"""

# Leads by the segment of the version that was valid on their day.
SEGMENT_AT_LEAD_SQL = f"""
WITH versions AS ({CUSTOMER_HISTORY_SQL}), first_touch AS ({FIRST_TOUCH_SQL}), milestones AS ({PRODUCT_MILESTONES_SQL})
SELECT v.segment, count(*) AS leads, {", ".join(f"count(m.{s.date_column}) AS {s.volume}" for s in STAGES)},
       count(m.account_opened_date_id) / count(*) AS lead_to_account_rate
FROM first_touch t LEFT JOIN versions v ON v.customer_id = t.customer_id AND strftime(v.valid_from, '%Y%m%d') <= t.lead_date_id
     AND (v.valid_to IS NULL OR strftime(v.valid_to, '%Y%m%d') > t.lead_date_id)
LEFT JOIN milestones m ON m.customer_id = t.customer_id GROUP BY 1
"""
