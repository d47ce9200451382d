"""Readers for landed raw snapshots and the tables the library writes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import stamp_to_timestamp
from tidemark.operators.curate import CURATED_COLUMNS

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "adj_close"]],
        T.StructField("volume", T.LongType()),
        T.StructField("category", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in ["year", "month", "day"]],
    ]
)

WINDOW_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [
    T.StructField("slug", T.StringType()), T.StructField("phase", T.StringType())
])


RAW_FIELDS = ["date", "open", "high", "low", "close", "adj_close", "volume", "symbol", "category"]
NUMERIC_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]

#: Snapshots whose header lines are read at the same time.
HEADERS_AT_ONCE = 16


def _snapshot_headers(spark: SparkSession, raw_root: str, entries: list[str] | None) -> dict[tuple[bool, tuple[str, ...]], list[str]]:
    """Flat CSV files (True) and snapshot folders (False), grouped by their header line.

    Reads one line per snapshot (metadata-sized work on the driver,
    like partition discovery); rows are never read here.
    """
    jvm = spark.sparkContext._jvm
    # Looking a class up costs as much as a call, so each is looked up once.
    new_path, new_reader, new_decoder = jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader
    root = new_path(raw_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def first_line(entry) -> tuple[bool, str, str | None]:
        """(flat, path, first line of the first file that isn't empty) of a snapshot; no line for anything else."""
        status = fs.getFileStatus(new_path(root, entry)) if isinstance(entry, str) else entry
        path, flat = status.getPath(), status.isFile()
        if not (path.getName().endswith(".csv") if flat else path.getName().startswith("snapshot=")):
            return flat, "", None
        parts = [(path.getName(), path, status)] if flat else [(p.getName(), p, s) for s in fs.listStatus(path) for p in [s.getPath()]]
        for name, part, found in sorted(parts, key=lambda p: p[0]):
            if name.startswith(("_", ".")) or found.isDirectory() or found.getLen() == 0:
                continue
            reader = new_reader(new_decoder(fs.open(part), "UTF-8"))
            try:
                return flat, path.toString(), reader.readLine()
            finally:
                reader.close()
        return flat, "", None

    groups: dict[tuple[bool, tuple[str, ...]], list[str]] = {}
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for flat, path, line in pool.map(first_line, fs.listStatus(root) if entries is None else entries):
            if line:
                header = tuple(c.strip().strip('"') for c in line.lstrip("\ufeff").split(","))
                groups.setdefault((flat, header), []).append(path)
    return groups


def read_raw_snapshots(spark: SparkSession, raw_root: str, multi_line: bool = False,
                       entries: list[str] | None = None, mark_labelled: bool = False) -> DataFrame:
    """Every landed CSV snapshot under ``raw_root`` in the raw-bar layout.

    A snapshot is a flat ``<name>.csv`` file or a ``snapshot=<name>`` folder;
    ``entries`` names those to read, if not all.  With ``mark_labelled`` a last
    column ``labelled`` tells whether the row's file has a category column.

    Snapshots may differ in column order or naming ('Adj Close', 'Date',
    ...): folders are grouped by header, each group is read with its own
    column order, and the groups are aligned by name.  Values are read as
    text and cast with ``try_cast`` (no inference pass; a malformed number
    becomes NULL instead of failing the job).  ``snapshot`` comes from the
    folder name and ``fetched_at`` from a column of that name, else from the
    UTC stamp inside the snapshot's name.

    Files are read in splittable blocks; pass ``multi_line=True`` only for
    snapshots whose quoted values hold line breaks (each file is then read
    by one task).
    """
    from tidemark.operators.curate import standardize_columns

    groups = _snapshot_headers(spark, raw_root, entries)
    if not groups:
        raise FileNotFoundError(f"no raw snapshot under {raw_root}")
    frames = []
    for (flat, header), folders in sorted(groups.items()):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header]
                              + [T.StructField("snapshot", T.StringType())] * (not flat))
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", multi_line)
            .option("basePath", raw_root)
            .csv(folders)
        )
        if flat:
            df = df.withColumn("snapshot", F.col("_metadata.file_name"))
        df = standardize_columns(df).withColumn("labelled", F.lit("category" in header))
        for c in [*RAW_FIELDS, "fetched_at"]:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast("string"))
        frames.append(df.select(*RAW_FIELDS, "fetched_at", "snapshot", "labelled"))
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    return raw.select(
        "snapshot",
        F.coalesce(F.col("fetched_at").try_cast("timestamp"), stamp_to_timestamp("snapshot")).alias("fetched_at"),
        "date",
        *[F.col(c).try_cast("double").alias(c) for c in NUMERIC_FIELDS],
        "symbol",
        "category",
        *["labelled"] * mark_labelled,
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in NUMERIC_FIELDS],
        T.StructField("symbol", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table of rejected raw lines (empty when nothing was rejected)."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def read_curated_prices(spark: SparkSession, path: str) -> DataFrame:
    """The curated table, with declared types."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def read_event_windows(spark: SparkSession, root: str, slug: str | None = None,
                       phase: str | None = None) -> DataFrame:
    """Window rows, optionally of one event and phase (partition pruning)."""
    df = spark.read.schema(WINDOW_SCHEMA).option("basePath", root).parquet(root)
    if slug is not None:
        df = df.where(F.col("slug") == slug)
    if phase is not None:
        df = df.where(F.col("phase") == phase)
    return df.select("slug", "phase", *CURATED_COLUMNS)
