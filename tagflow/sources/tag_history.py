"""Complete tag histories: a tag-history export (CSV with a header row) read as tag reads.

A tag-history export lists every read of the requested tags with their mark
attributes, under long human-readable headers and text dates. The scan matches
headers by their snake-case form (case, spaces and punctuation do not matter),
parses the text times (a value that does not parse becomes NULL and the read is
later dropped like any read without a time), and returns the columns of the read
extracts, so the export feeds the same compression as landed extracts.

The export has no read id. Each read gets one from a 64-bit hash of all its
values, moved on where different reads have the same hash: identical rows, which a
repeated export or request yields, share an id and count once, different rows never
do, and the id gives a fixed tie-break between reads of one tag at the same second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.schemas import TAG_READS
from tagflow.sources.rate_sheets import snake_case

# Headers of a tag-history export, as written, and the read column each fills.
HISTORY_HEADERS = {
    "Tag Code": "tag_code",
    "Mark Species Name": "species",
    "Event Site Code Value": "site_code",
    "Antenna ID": "antenna_id",
    "Event Date Time Value": "obs_time",
    "Event Type Name": "event_type_name",
    "Event Trans Status": "trans_status",
    "Mark File Name": "file_id",
    "Mark Site Code Value": "mark_site",
    "Mark Date MMDDYYYY": "mark_date",
    "Mark Rear Type Name": "mark_rear_type_name",
    "Release Site Code Value": "rel_site",
    "Release Date MMDDYYYY": "rel_date",
    "Mark Length MM": "length",
    "Mark Flags": "flags",
}
# Text formats of the export's times and dates.
HISTORY_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
HISTORY_DATE_FORMAT = "MM/dd/yyyy"

_BY_KEY = {snake_case(header): column for header, column in HISTORY_HEADERS.items()}


def _wall_clock(text: Column, form: str = HISTORY_TIME_FORMAT) -> Column:
    """``text`` as a time without zone; the session's time zone plays no part."""
    utc = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(form + " Z"))
    seconds = (F.unix_micros(utc) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def scan_tag_history(spark: SparkSession, path: str, spawn_year: int | None = None) -> DataFrame:
    """Reads of a tag-history export at ``path`` with the columns of the read extracts.

    Every column is read as text (no inference) and typed here. The season comes
    from a ``spawn_year=`` folder of the export when it has one, else from
    ``spawn_year``; an export of one season's tag list is stamped with that season.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = {}
    for name in raw.columns:
        key = snake_case(name)
        if key in _BY_KEY:
            cols[_BY_KEY[key]] = F.col(f"`{name}`")
        elif key == "spawn_year":
            cols["spawn_year"] = F.col(f"`{name}`")
    if "spawn_year" not in cols:
        cols["spawn_year"] = F.lit(spawn_year)

    def raw_text(column: str):
        return cols[column].cast("string") if column in cols else F.lit(None).cast("string")

    def text(column: str):
        return F.trim(raw_text(column))

    def nullable(column: str):
        value = text(column)
        return F.when(value != "", value)

    typed = {
        "species": nullable("species"),
        "spawn_year": cols["spawn_year"].cast("int"),
        "tag_code": nullable("tag_code"),
        "site_code": nullable("site_code"),
        "antenna_id": nullable("antenna_id"),
        "obs_time": _wall_clock(nullable("obs_time")),
        "event_type_name": nullable("event_type_name"),
        "trans_status": nullable("trans_status"),
        "file_id": nullable("file_id"),
        "mark_site": nullable("mark_site"),
        "mark_date": F.try_to_timestamp(nullable("mark_date"), F.lit(HISTORY_DATE_FORMAT)).cast("date"),
        "mark_rear_type_name": nullable("mark_rear_type_name"),
        "rel_site": nullable("rel_site"),
        "rel_date": F.try_to_timestamp(nullable("rel_date"), F.lit(HISTORY_DATE_FORMAT)).cast("date"),
        "length": nullable("length").try_cast("double"),
        # Mark flags keep their spacing: the classification rules match codes inside the text.
        "flags": F.when(raw_text("flags") != "", raw_text("flags")),
    }
    rows = raw.select(*[typed[c].alias(c) for c in typed])
    # The hash skips NULLs, so which values are NULL is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in typed])
    same_hash = Window.partitionBy("_hash").orderBy(*typed)
    out = (rows.withColumn("_hash", F.xxhash64(*typed, nulls))
           .withColumn("obs_id", F.col("_hash").bitwiseXOR((F.dense_rank().over(same_hash) - 1).cast("long")))
           .withColumn("extract_id", F.lit(None).cast("long"))
           .withColumn("landed_at", F.lit(None).cast("timestamp")))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TAG_READS.fields])


def history_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of a complete tag history (``tag_code``, ``site_code``, ``antenna_id``, ``event_type_name``,
    ``obs_time``), each once, and the lines that cannot be used with a ``reason``.

    White space around values is removed and an empty value is NULL. Lines that are equal in
    every column are one event.
    """
    def value(c: str) -> Column:
        text = F.regexp_replace(c, r"^\s+|\s+$", "")
        return F.when(text != "", text).alias(c)

    rows = lines.select(*[value(c) for c in lines.columns]).withColumn("obs_time", _wall_clock(F.col("event_date_time"), "MM/dd/yyyy HH:mm:ss"))
    reason = F.when(F.col("tag_code").isNull(), "missing tag_code").when(F.col("obs_time").isNull(), "unreadable event_date_time")
    rows = rows.withColumn("reason", reason)
    events = rows.where("reason is null").drop("reason").distinct()
    return (events.select("tag_code", F.col("event_site_code").alias("site_code"), "antenna_id", "event_type_name", "obs_time"),
            rows.where("reason is not null").drop("obs_time"))
