"""The serving table: cache hashes stored per namespace.

Layout: ``<root>/namespace=<name>/`` holds the long-form rows of one
namespace, so a prefix read that names a namespace only lists that folder.
A refresh first writes every new row to a staging folder (so the new hashes
exist in full before anything is dropped), then replaces each namespace
folder whole from the staged copy, even when the new result is empty. No key
of an earlier refresh survives in a replaced namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.sinks.files import path_exists, remove_own_folder

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("cache_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


class ServingTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def namespace_path(self, namespace: str) -> str:
        return f"{self.root}/namespace={namespace}"

    def replace(self, rows_by_namespace: dict[str, DataFrame], token: str) -> None:
        staging = f"{self.root}/_staging/{token}"
        staged = None
        for ns, rows in rows_by_namespace.items():
            part = rows.select("cache_key", "field", "value").withColumn("namespace", F.lit(ns))
            staged = part if staged is None else staged.unionByName(part)
        staged.write.mode("overwrite").partitionBy("namespace").parquet(staging)
        schema = T.StructType(SERVING_SCHEMA.fields + [T.StructField("namespace", T.StringType())])
        copy = self.spark.read.schema(schema).parquet(staging)
        for ns in rows_by_namespace:
            (
                copy.where(F.col("namespace") == ns)
                .drop("namespace")
                .hint("rebalance")
                .write.mode("overwrite")
                .parquet(self.namespace_path(ns))
            )
        remove_own_folder(self.spark, staging)

    def read(self) -> DataFrame:
        schema = T.StructType(SERVING_SCHEMA.fields + [T.StructField("namespace", T.StringType())])
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def scan_prefix(self, prefix: str) -> DataFrame:
        """Every stored row whose key starts with ``prefix`` (case-sensitive).

        The key filter is pushed to the Parquet scan; when the prefix names a
        whole namespace (``name:``) the other namespace folders are pruned.
        """
        rows = self.read()
        if ":" in prefix:
            rows = rows.where(F.col("namespace") == prefix.split(":", 1)[0])
        return rows.where(F.col("cache_key").startswith(prefix)).select("cache_key", "field", "value")
