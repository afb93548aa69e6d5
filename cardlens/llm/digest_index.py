"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each new batch is aggregated to one row per digest,
anti-joined against the index with a sort-merge join, and appended. Only the new digests are shuffled, regardless
of the size of the index. The implementation uses only built-in Spark functions.
"""

import atexit
import json
from contextlib import suppress
from hashlib import sha256

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from cardlens.llm.documents import (
    ascii_lower,
    document_key,
    text_or_empty,
    join_documents,
)
from cardlens.operators.joins import HotKeys, skew_aware_join
from cardlens.sources import files
from cardlens.sources.scratch import materialize, new_path


class DigestIndex:
    """Maps the SHA-256 ``digest`` of each text seen so far to the ID of its canonical document (``keep_id``).

    Opens the index at ``path``, or creates it with ``buckets`` buckets (default: the number of shuffle partitions).
    The bucket count can only be changed through ``copy_to``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        path = files.qualify_path(spark, path)
        layout_path = f"{path}/layout.json"
        if not files.exists(spark, layout_path):
            n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_text(spark, layout_path, json.dumps({"buckets": n_buckets}))
        self.buckets = json.loads(files.read_text(spark, layout_path))["buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index at {path} has {self.buckets} buckets, not {buckets}"
            )

        self.table = f"digest_index_{sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=files.make_dirs(spark, f"{path}/digests"),
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in scratch space for one-off deduplication."""
        index = cls(spark, new_path(spark, "digests"))

        @atexit.register
        def drop_temp_table() -> None:
            with suppress(Py4JError, PySparkException, ConnectionError):
                spark.sql(f"DROP TABLE IF EXISTS {index.table}")

        return index

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current rows."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows of ``digests`` that are not in the index, with one partition per bucket."""
        return digests.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in ``docs`` and return a deduplication result for each row.

        Texts are compared after lowercasing A-Z, with null treated as empty. An already indexed text keeps its
        canonical document; for a new text, the largest ``doc_id`` is chosen. The operation is idempotent: retrying
        the same rows, for example after a failure, leaves the index unchanged and returns the same results.

        The result has ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with that text, counting
        duplicates), ``kept``, ``digest`` and the document ``key``. A row with a null ID is kept only if no row with
        the same text has an ID. Empty input returns no rows, and other columns are ignored.
        """
        digest = unhex(sha2(ascii_lower(text_or_empty(docs)), 256))
        digests = materialize(
            docs.select(document_key(docs).alias("key"), digest.alias("digest"))
        )
        max_id = F.max("key.doc_id").cast("long").alias("keep_id")
        group_size = count("*").alias("group_size")
        groups = materialize(digests.groupBy("digest").agg(max_id, group_size))
        self.unseen(groups.select("digest", "keep_id")).write.insertInto(self.table)

        canonical_ids = groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        joined = skew_aware_join(
            digests,
            canonical_ids,
            "digest",
            hot=HotKeys(groups, counted_in="group_size"),
        )
        is_canonical = col("key.doc_id").eqNullSafe(col("keep_id"))
        return joined.select(
            "key.doc_id",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
            "digest",
            "key",
        )

    def copy_to(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to ``path``, keeping the same number of ``buckets`` by default.

        Each batch appends a file to every bucket, and the copy compacts them to one file per bucket. Use this also to
        rebucket an index that has grown too large. The source is not modified, and an interrupted copy can be retried.
        """
        target = DigestIndex(self.spark, path, buckets or self.buckets)
        target.unseen(self.entries()).write.insertInto(target.table)
        return target


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to ``index`` and return the canonical documents with all columns. Duplicate rows appear once."""
    canonical_keys = (
        index.add(docs)
        .filter("kept")
        .select("digest", "key")
        .dropDuplicates(["digest"])
    )
    return join_documents(canonical_keys.select("key"), docs).select("row.*")
