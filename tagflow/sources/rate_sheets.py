"""Rate sheets exported from workbooks: snake-case headers and typed columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TAG_SHEET_TYPES = {"tag": "string", "brood_year": "int", "release_site_code": "string", "ocean_age": "int",
                   "sby_c": "string", "expansion": "double"}
HATCHERY_SHEET_TYPES = {"hatchery": "string", "migr_year": "int", "pit_release_ral": "double",
                        "hatch_release": "double"}


class SheetError(ValueError):
    """A rate sheet lacks a column that the estimate needs."""


def snake_case(name: str) -> str:
    """Lower snake case: case, spaces and punctuation do not matter ('Brood Year' -> 'brood_year')."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def normalise_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])


def _whole(value: Column) -> Column:
    """A whole number, which workbooks may write with decimals ('2019.0')."""
    number = value.try_cast("double")
    return F.coalesce(value.try_cast("int"), F.when(number == F.floor(number), number).try_cast("int"))


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each declared column; a value that cannot be read as its type becomes NULL.

    Raises :class:`SheetError` when a declared column is missing.
    """
    # 'OceanAge', 'Ocean Age' and 'ocean_age' are one header, and so is 'oceanage'.
    found = {c.replace("_", ""): c for c in df.columns}
    missing = [name for name in types if name.replace("_", "") not in found]
    if missing:
        raise SheetError("the sheet has no column " + ", ".join(missing))
    cols = []
    for name, typ in types.items():
        c = F.col(found[name.replace("_", "")]).cast("string")
        cols.append((c if typ == "string" else _whole(c) if typ == "int" else c.try_cast(typ)).alias(name))
    return df.select(*cols)


def load_sheet(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).csv(path)
    return spark.read.format(fmt).load(path)


def read_sheet(spark: SparkSession, path: str, types: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """The declared columns of a sheet, whatever the case and punctuation of its headers."""
    return typed(normalise_headers(load_sheet(spark, path, fmt)), types)


def scan_rate_sheet(spark: SparkSession, tag_path: str, hatchery_path: str,
                    fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """(tag rate sheet with ``exp_rate``, hatchery release sheet), typed and with a tag on every row."""
    tags = read_sheet(spark, tag_path, TAG_SHEET_TYPES, fmt)
    tags = tags.where(F.col("tag").isNotNull()).withColumnRenamed("expansion", "exp_rate")
    hatch = read_sheet(spark, hatchery_path, HATCHERY_SHEET_TYPES, fmt)
    return tags, hatch
