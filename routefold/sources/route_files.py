"""Route file versions: RFC 4180 parsing of whole-file bodies into snapshot rows.

Each row of ``route_files`` is one version of one headerless CSV file ``host,url,url,...``.
A body is tokenised JVM-side with one anchored regular expression (``\\G`` makes every token
start where the previous one ended), so a syntax error simply stops the token stream; the
version is unreadable when the tokens do not cover the whole body. Record and field numbers
come from running counts over each file's tokens, partitioned by (path, version), so the
work scales with the number of files and each task holds one file.

CSV rules: CRLF or LF end records, blank lines are skipped, quoted fields may hold commas,
line breaks and doubled quotes, spaces are kept, and a quote inside an unquoted field or an
unclosed quote is a syntax error for the whole version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routefold.functions.urls import with_endpoint

# RFC 4180 field: quoted (doubled quotes inside) or unquoted (no quote, comma or line end);
# written as unrolled possessive loops, so neither long fields nor long lines recurse in the regex engine
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+(?:\r(?!\n)[^",\r\n]*+)*+)'
# one record: fields separated by commas, ended by a line end or the end of input; \G makes
# each record start where the previous one ended, so a syntax error stops the stream
CSV_RECORD = r'\G(?:' + CSV_FIELD + r',)*+' + CSV_FIELD + r'(?:\r?\n|\z)'
CSV_FIELD_TOKEN = r'\G' + CSV_FIELD + r'(?:,|\r?\n|\z)'


def distinct_versions(route_files: DataFrame) -> DataFrame:
    """One row per (path, version); delivery copies of a version are identical.

    Bodies are whole files, so a few rows carry a lot of text: the rows are spread by
    (path, version) over as many tasks as the cluster has cores (a fixed-count repartition
    that adaptive execution leaves alone), and the de-duplication reuses that partitioning.
    """
    n = max(route_files.sparkSession.sparkContext.defaultParallelism, 1)
    return route_files.repartition(n, "path", "version").dropDuplicates(["path", "version"])


def _records(files: DataFrame) -> DataFrame:
    recs = F.regexp_extract_all(F.col("body"), F.lit(CSV_RECORD), F.lit(0))
    covered = F.aggregate(recs, F.lit(0).cast("bigint"), lambda acc, t: acc + F.length(t))
    return (files
            .withColumn("_recs", recs)
            .withColumn("readable", F.col("body").isNotNull()
                        & (F.coalesce(covered, F.lit(0)) == F.length(F.col("body")))))


def _field_value(tok):
    """Unquote one field token (field plus its terminator)."""
    term = (F.when(tok.endswith("\r\n"), 2).when(tok.endswith("\n") | tok.endswith(","), 1).otherwise(0))
    raw = tok.substr(F.lit(1), F.length(tok) - term)
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    unquoted = F.replace(F.replace(inner, F.lit('""'), F.lit('"')), F.lit("\r\n"), F.lit("\n"))
    return F.when(raw.startswith('"'), unquoted).otherwise(raw)


def parse_route_files(route_files: DataFrame) -> dict[str, DataFrame]:
    """Parse every version into ``versions``, ``fields``, ``snapshots`` and ``rejects``.

    - versions: path, version, written_at, readable (a row even for empty versions)
    - fields: path, version, written_at, line (1-based record), pos (field index; the host is field 0,
      so URLs count from 1), host, raw
    - snapshots: path, version, written_at, line, pos, host, url (canonical; valid URLs only)
    - rejects: path, version, line, pos, host, raw, reason (bad URLs and unreadable versions)

    Records and fields come from anchored regular expressions and array functions on each
    row, so parsing needs no shuffle: a file is parsed where it is read.
    """
    files = _records(distinct_versions(route_files).select("path", "version", "written_at", "body"))
    versions = files.select("path", "version", "written_at", "readable")
    # blank lines are skipped; a zero-length record is the end of input
    recs = F.filter(F.col("_recs"), lambda r: ~r.isin("", "\n", "\r\n"))
    lines = (files.filter("readable")
             .select("path", "version", "written_at", F.posexplode(recs).alias("rec_idx", "rec")))
    toks = F.regexp_extract_all(F.col("rec"), F.lit(CSV_FIELD_TOKEN), F.lit(0))
    # the scan ends with a zero-length token at the end of the record; it is a real (empty)
    # last field only when the record ends with a separator
    toks = F.when(F.col("rec").endswith(","), toks).otherwise(F.filter(toks, lambda t: F.length(t) > 0))
    lines = lines.select("path", "version", "written_at", (F.col("rec_idx") + 1).cast("bigint").alias("line"),
                         F.transform(toks, _field_value).alias("vals"))
    lines = lines.filter(F.size("vals") > 1)
    fields = lines.select("path", "version", "written_at", "line", F.get(F.col("vals"), 0).alias("host"),
                          F.posexplode(F.slice("vals", F.lit(2), F.size("vals"))).alias("p", "raw"))
    fields = fields.select("path", "version", "written_at", "line", (F.col("p") + 1).cast("int").alias("pos"),
                           "host", "raw")
    parsed = with_endpoint(fields, F.col("raw"))
    snapshots = (parsed.filter("ep.valid")
                 .select("path", "version", "written_at", "line", "pos", "host", F.col("ep.url").alias("url")))
    bad_urls = (parsed.filter(~F.col("ep.valid"))
                .select("path", "version", "line", "pos", "host", "raw", F.col("ep.reason").alias("reason")))
    unreadable = (files.filter(~F.col("readable"))
                  .select("path", "version", F.lit(None).cast("bigint").alias("line"),
                          F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("host"),
                          F.lit(None).cast("string").alias("raw"),
                          F.when(F.col("body").isNull(), "unreadable_version")
                          .otherwise("csv_syntax_error").alias("reason")))
    return {"versions": versions, "fields": fields, "snapshots": snapshots,
            "rejects": bad_urls.unionByName(unreadable)}


def read_route_file_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read route file versions kept as files into the route_files shape.

    Every file is one version, read whole (one row per file). A file named ``<name>.v<N>``
    is version N of ``<name>``; other files are numbered per name by modification time.
    ``written_at`` is the file's modification time. Unreadable text is not possible here,
    so every body is present.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"))
    suffix = r"^(.*)\.v([0-9]+)$"
    named = files.withColumn("path", F.when(F.col("file").rlike(suffix), F.regexp_extract("file", suffix, 1))
                             .otherwise(F.col("file")))
    by_time = F.row_number().over(Window.partitionBy("path").orderBy("written_at", "file"))
    version = F.when(F.col("file").rlike(suffix), F.regexp_extract("file", suffix, 2).cast("bigint")) \
        .otherwise(by_time.cast("bigint"))
    return named.select("path", version.alias("version"), "written_at", "body")
