"""Parquet tables of a data folder, read with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema (columns matched by name)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a Parquet table and return its path."""
    df.write.mode(mode).parquet(path)
    return path


#: Bits of a row number that count rows within one file.
_PLACE_BITS = 33


def numbered(df: DataFrame, file_col: str, place_col: str, number_col: str) -> DataFrame:
    """``df`` with row numbers that grow by file name, then by place in the file; both columns are dropped."""
    # One row per file, and the driver lists those anyway.
    files = df.select(file_col).distinct().withColumn("_file", F.row_number().over(Window.orderBy(file_col)).cast("bigint"))
    # Places may carry the number of a scan partition in their upper bits.
    place = F.col(place_col).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    number = F.shiftleft("_file", _PLACE_BITS) + place
    return df.join(files, file_col).withColumn(number_col, number).drop(file_col, place_col, "_file")
