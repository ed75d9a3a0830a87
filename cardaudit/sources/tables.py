"""Readers for the landed Parquet exports, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardaudit import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the declared schema of that export."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def block_ops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "block_ops")


def call_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_log")


def sms_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sms_log")


def crm_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_events")


def card_status_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_status_log")
