"""Load the warehouse's input tables by name from a single directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from boletim.operators.schools import school_table, to_candidates, to_schools


class Inputs:
    """Reader for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def exam(self) -> DataFrame:
        return self.table("exam_raw")

    @cached_property
    def census(self) -> DataFrame:
        return self.table("census_raw")

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.table("municipalities")

    @cached_property
    def candidates(self) -> DataFrame:
        return to_candidates(self.exam)

    @cached_property
    def schools(self) -> DataFrame:
        return to_schools(self.census)

    @cached_property
    def school_table(self) -> DataFrame:
        return school_table(self.schools, self.candidates)
