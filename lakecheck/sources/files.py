"""File sources and sinks: partitioned Parquet, header CSV and folders of text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.cleaning import null_token


def all_string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def write_partitioned(df: DataFrame, path: str, by: str = "entity", files_per_partition: int | None = None) -> None:
    """Write Parquet partitioned by ``by``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite commits each partition through Spark's output committer, so a
    stopped attempt leaves no partial partition behind and other partitions keep their files.
    """
    out = df
    if files_per_partition:
        out = df.repartition(files_per_partition, by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema and column order."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    df = spark.read.schema(st).parquet(path)
    return df.select(*st.fieldNames())


def scan_available(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    values: Sequence[str],
    by: str = "entity",
) -> DataFrame:
    """Rows of the requested partitions that exist; missing ones are skipped without error.

    Partition discovery lists the table folder once; the requested values become a partition
    filter, so only existing, requested partitions are read.  With none, the result is empty
    with the declared schema.
    """
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    present = []
    if fs.exists(jvm_path):
        for status in fs.listStatus(jvm_path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{by}="):
                present.append(name.split("=", 1)[1])
    wanted = [v for v in values if v in set(present)]
    if not wanted:
        return spark.createDataFrame([], st)
    df = spark.read.schema(st).option("basePath", path).parquet(*[f"{path}/{by}={v}" for v in wanted])
    return df.select(*st.fieldNames())


# Header CSV with doubled quotes; white space is never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# The marker written for null when null and the empty string must stay apart.
NULL_MARKER = "\\N"


def csv_sink(df: DataFrame, path: str, by: str | None = None, files: int | None = None,
             null_marker: str | None = NULL_MARKER) -> None:
    """Header CSV, quotes doubled, white space kept; '' is written as ``""``.

    Null is written as ``null_marker`` (``\\N``), or as an empty field when it is None.
    """
    out = df.repartition(files) if files else df
    opts = dict(CSV_OPTIONS, nullValue=null_marker or "", emptyValue='""', quoteAll="false")
    w = out.write.mode("overwrite").options(**opts)
    if by:
        w = w.partitionBy(by)
    w.csv(path)


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    null_tokens: bool = False,
    multiline: bool = True,
    null_marker: str | None = NULL_MARKER,
) -> DataFrame:
    """Read header CSV with a declared all-string schema: no type is inferred.

    Quoted fields may hold separators, doubled quotes and newlines (``multiline``).  A field
    equal to ``null_marker`` reads as null (with None, an empty field does); with
    ``null_tokens`` the whole-value null tokens read as null too.
    """
    opts = dict(CSV_OPTIONS, multiLine=str(multiline).lower(), emptyValue="", nullValue=null_marker or "")
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.options(**opts).schema(all_string_schema(columns)).csv(paths)
    if null_tokens:
        df = df.select(*[null_token(c).alias(c) for c in columns])
    return df


def text_corpus_scan(spark: SparkSession, root: str, pattern: str = "*.md") -> DataFrame:
    """One row per file under ``root`` matching ``pattern``: relative ``source`` and whole ``text``.

    Files are read as bytes and decoded as UTF-8, so line ends and blank lines are kept
    exactly.  Spark's file scans skip zero-length files, so those are taken from a metadata
    listing of the folder (the listing a scan makes anyway) and added with an empty text.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
           .option("recursiveFileLookup", "true").load(root))
    base = spark._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    path = F.call_function("try_url_decode", F.regexp_replace(F.col("path"), r"\+", "%2B"))
    rel = F.regexp_replace(F.regexp_replace(path, r"^[a-zA-Z]+:(//[^/]*)?", ""), "^" + _re_escape(base) + "/", "")
    texts = raw.select(rel.alias("source"), F.decode(F.col("content"), "UTF-8").alias("text"))
    empty = _empty_files(spark, root, pattern)
    if not empty:
        return texts
    return texts.unionByName(spark.createDataFrame([(p, "") for p in empty], "source string, text string"))


def _empty_files(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Relative paths of the zero-length files under ``root`` whose name matches ``pattern``."""
    import fnmatch

    jvm = spark._jvm
    top = jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(top):
        return []
    base = fs.makeQualified(top).toUri().getPath().rstrip("/")
    found = []
    it = fs.listFiles(top, True)
    while it.hasNext():
        st = it.next()
        if st.getLen() == 0 and fnmatch.fnmatchcase(st.getPath().getName(), pattern):
            full = st.getPath().toUri().getPath()
            found.append(full[len(base) + 1:] if full.startswith(base + "/") else full)
    return found


def _re_escape(s: str) -> str:
    import re

    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", s)


def first_available(
    spark: SparkSession,
    loaders: Sequence,
    schema: T.StructType | str,
) -> tuple[DataFrame, int | None]:
    """The first loader (a function of no arguments returning a DataFrame) that succeeds.

    Each loader is tried in order, for example the database table, then the exported report;
    a failure to plan or to find the source moves on to the next one.  When every loader fails,
    an empty result with the declared schema is returned.  Also returns the index of the loader
    used (None for the empty result).
    """
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    for i, load in enumerate(loaders):
        try:
            df = load()
            df.schema
            return df.select(*[F.col(f.name).cast(f.dataType) for f in st.fields]), i
        except Exception:  # an unavailable source: try the next one
            continue
    return spark.createDataFrame([], st), None
