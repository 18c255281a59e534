"""Written-table helpers: Parquet hand-over, file manifests and publish markers.

Everything goes through the DataFrame reader and writer, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Bound on rows per written file, so that checksums and later scans spread over tasks.
MAX_RECORDS_PER_FILE = 5_000_000
# Bytes of a file that a checksum task holds at a time.
HASH_BLOCK = 8 << 20


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (
        df.write.mode(mode)
        .option("compression", "zstd")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .parquet(path)
    )


def hand_over(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table and continue from the written files.

    This cuts the lineage (a lost executor recomputes from the files, not
    from the raw sources) and gives later joins exact size statistics.
    """
    write_table(df, path)
    # The schema is known: reading it back needs no footer scan or listing job.
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(*steps):
    """Run independent driver-side steps (each submitting its own Spark jobs) at the same time.

    Spark schedules jobs from several threads side by side, so branches of a
    build that share no input keep all executors busy instead of queueing.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file exists (read through the binary-file source; use on small files)."""
    try:
        spark.read.format("binaryFile").load(path).limit(1).count()
        return True
    except AnalysisException:
        return False


def committed(spark: SparkSession, table_dir: str) -> bool:
    """Whether a table folder was fully written: its commit marker exists (nothing else is read)."""
    return exists(spark, f"{table_dir.rstrip('/')}/_SUCCESS")


def file_checksums(spark: SparkSession, table_dir: str, table: str, block: int = HASH_BLOCK) -> DataFrame:
    """Bytes and SHA-256 of every Parquet part file of a table, read in blocks of bounded size.

    Tasks open the files with pyarrow, which reads local, HDFS, S3 and GCS paths.
    """

    def run(batches):
        import hashlib

        import pyarrow as pa
        from pyarrow import fs

        for batch in batches:
            digests = []
            for path in batch["path"].to_pylist():
                store, place = fs.FileSystem.from_uri("file:///" + path[5:].lstrip("/") if path.startswith("file:") else path)
                digest = hashlib.sha256()
                with store.open_input_file(place) as f:
                    while held := f.read(block):
                        digest.update(held)
                digests.append(digest.hexdigest())
            yield pa.record_batch([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "sha256"])

    # Only names and sizes come from this reader; it never loads a file.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table_dir).select("path", "length")
    return files.repartition("path").mapInArrow(run, "path string, length long, sha256 string").select(
        F.lit(table).alias("table_name"),
        F.regexp_extract("path", "[^/]+$", 0).alias("file_name"),
        F.col("length").alias("bytes"),
        "sha256",
    )


def file_manifest(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """One row per Parquet part file of a written table: rows, bytes and SHA-256."""
    files = file_checksums(spark, table_dir, table).drop("table_name")
    counts = (
        spark.read.parquet(table_dir)
        .select(F.regexp_extract(F.col("_metadata.file_path"), "[^/]+$", 0).alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        files.join(counts, "file_name", "left")
        .select(
            F.lit(table).alias("table_name"),
            "file_name",
            F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
            "bytes",
            "sha256",
        )
    )


def manifest_of(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    parts = [file_manifest(spark, f"{root}/{t}", t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
