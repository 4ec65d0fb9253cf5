"""Readers for the landed Parquet deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

POSTINGS = "job_postings"
SKILLS = "job_skills"
SUMMARIES = "job_summaries"
UPDATES = "posting_updates"
CHECKS = "posting_checks"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table, read lazily; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Deliveries:
    """The raw deliveries stored under one folder."""

    spark: SparkSession
    root: str

    @property
    def postings(self) -> DataFrame:
        return read_table(self.spark, self.root, POSTINGS)

    @property
    def skills(self) -> DataFrame:
        return read_table(self.spark, self.root, SKILLS)

    @property
    def summaries(self) -> DataFrame:
        return read_table(self.spark, self.root, SUMMARIES)

    @property
    def updates(self) -> DataFrame:
        return read_table(self.spark, self.root, UPDATES)

    @property
    def checks(self) -> DataFrame:
        return read_table(self.spark, self.root, CHECKS)
