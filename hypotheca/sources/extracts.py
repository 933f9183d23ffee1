"""Catalogue of a folder of semicolon-separated source extracts.

An extract is a file, or a folder named ``*.csv`` of part files that each start
with the header. One distributed job over every file: lines are read as text with
their file and extract; the header of a file is its first line (the first row of the split
that starts at byte 0, where rows keep file order); each column's type is
voted over all of the extract's values; ten sample rows per extract are kept; an
extract name without a mapping gets the table name ``Unknown / Unmapped``.
Files that are not valid UTF-8 are read as Latin-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNMAPPED = "Unknown / Unmapped"
SAMPLE_ROWS = 10


def _lines(spark: SparkSession, folder: str, encoding: str) -> DataFrame:
    """Whole lines with their file and extract, read by the CSV reader (which honours the
    encoding) with a separator and quote that never occur."""
    path = F.col("_metadata.file_path")
    part_folder = F.regexp_extract(path, r"([^/]+\.csv)/[^/]+$", 1)
    extract = (F.when(part_folder != "", F.url_decode(F.replace(part_folder, F.lit("+"), F.lit("%2B"))))
               .otherwise(F.col("_metadata.file_name")))
    return (spark.read.schema("line string").option("encoding", encoding).option("sep", "\u0001")
            .option("quote", "\u0000").option("escape", "\u0000").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(folder)
            .select(extract.alias("file_name"), path.alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_pos"), F.coalesce(F.col("line"), F.lit("")).alias("line")))


def extract_catalog(spark: SparkSession, folder: str, mapping: DataFrame) -> DataFrame:
    """One row per extract: table name, columns, inferred types, sample rows, error."""
    lines = _lines(spark, folder, "UTF-8")
    bad_utf8 = lines.where(F.col("line").contains("�")).select("_path").distinct()
    latin = _lines(spark, folder, "ISO-8859-1").join(bad_utf8, "_path", "left_semi")
    lines = lines.join(bad_utf8, "_path", "left_anti").unionByName(latin)
    lines = lines.where(F.length(F.trim("line")) > 0)
    first = (lines.where(F.col("_block") == 0).groupBy("_path").agg(F.min("_pos").alias("_hdr_pos")))
    tagged = lines.join(first, "_path", "left")
    header = (tagged.where(F.col("_pos") == F.col("_hdr_pos")).groupBy("file_name").agg(F.min_by("line", "_path").alias("line"))
              .select("file_name", F.split(F.regexp_replace("line", "\r$", ""), ";").alias("columns")))
    data = tagged.where(F.col("_pos") != F.col("_hdr_pos")).select(
        "file_name", "_path", "_pos", F.split(F.regexp_replace("line", "\r$", ""), ";").alias("values"))
    cells = data.select("file_name", F.posexplode("values").alias("col_index", "value")).withColumn(
        "value", F.nullif(F.trim("value"), F.lit("")))
    votes = cells.groupBy("file_name", "col_index").agg(
        F.count("value").alias("_n"),
        F.count(F.col("value").try_cast("bigint")).alias("_int"),
        F.count(F.col("value").try_cast("double")).alias("_dbl"),
        F.count(F.coalesce(F.try_to_date("value", "yyyy-MM-dd"), F.try_to_date("value", "dd-MM-yyyy"))).alias("_date"))
    kind = (F.when(F.col("_n") == 0, F.lit("empty")).when(F.col("_int") == F.col("_n"), F.lit("integer"))
            .when(F.col("_dbl") == F.col("_n"), F.lit("double")).when(F.col("_date") == F.col("_n"), F.lit("date"))
            .otherwise(F.lit("text")))
    types = (votes.groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("col_index", kind.alias("t"))))
                                            .alias("_types"))
             .select("file_name", F.transform("_types", lambda x: x["t"]).alias("types")))
    w = Window.partitionBy("file_name").orderBy("_path", "_pos")
    samples = (data.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= SAMPLE_ROWS)
               .groupBy("file_name").agg(F.sort_array(F.collect_list(F.struct("_rn", F.array_join("values", ";")
                                                                                .alias("row")))).alias("_s"))
               .select("file_name", F.transform("_s", lambda x: x["row"]).alias("sample_rows")))
    widths = data.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"),
                                           F.max(F.size("values")).alias("_max_width"))
    base = F.regexp_replace("file_name", r"_[0-9]{8}\.csv$", "")
    files = lines.select("file_name").distinct().withColumn("source_name", base)
    cat = (files.join(F.broadcast(mapping.select(F.col("filename").alias("source_name"),
                                                 F.col("dwh_table_name").alias("table_name"))),
                      "source_name", "left")
           .join(header, "file_name", "left").join(types, "file_name", "left")
           .join(samples, "file_name", "left").join(widths, "file_name", "left"))
    error = (F.when(F.col("columns").isNull(), F.lit("no header line"))
             .when(F.col("_max_width") > F.size("columns"), F.lit("rows wider than the header")))
    return cat.select("file_name", F.coalesce("table_name", F.lit(UNMAPPED)).alias("table_name"), "columns",
                      "types", F.coalesce("data_rows", F.lit(0)).alias("data_rows"), "sample_rows",
                      error.alias("error"))


# How extracts write text and load times: RFC 4180 quotes, blanks as they are, microseconds.
EXTRACT_FORMAT = {"sep": ";", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "nullValue": "", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}
UNREADABLE = "_unreadable"


def encodings(spark: SparkSession, files: str) -> dict[str, list[str]]:
    """The files by encoding: UTF-8, or Latin-1 for those that are not valid UTF-8."""
    valid = F.bool_and(F.is_valid_utf8("value"))
    found = (spark.read.text(files).groupBy(F.col("_metadata.file_path").alias("path"))
             .agg(F.when(valid, "UTF-8").otherwise("ISO-8859-1").alias("encoding")).collect())  # one row per file
    return {e: sorted(r["path"] for r in found if r["encoding"] == e) for e in {r["encoding"] for r in found}}


def load_extracts(spark: SparkSession, files: str, schema: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load semicolon-separated extracts with a header into a typed table.

    Returns what is stored below ``folder``: the readable records in the columns of
    ``schema`` (empty text as NULL), and the others as (``file_name``, ``raw_record``):
    records with too few or too many fields, or with a value that is not of its
    column's type. Quoted text may contain line breaks, so a file is read by one task;
    large extracts come as folders of part files."""
    columns = spark.createDataFrame([], schema).schema
    records = None
    for encoding, paths in encodings(spark, files).items():
        read = (spark.read.schema(f"{schema}, {UNREADABLE} string").options(**EXTRACT_FORMAT).option("encoding", encoding)
                .option("header", True).option("multiLine", True).option("lineSep", "\n").option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", UNREADABLE).csv(paths)
                .withColumn("file_name", F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))))
        records = read if records is None else records.unionByName(read)
    if records is None:
        records = spark.createDataFrame([], f"{schema}, {UNREADABLE} string, file_name string")
    # Stored first, as both tables need every column parsed.
    records.withColumn("readable", F.col(UNREADABLE).isNull()).write.partitionBy("readable").parquet(folder)
    stored = spark.read.schema(f"{schema}, {UNREADABLE} string, file_name string, readable boolean").parquet(folder)
    typed = [F.nullif(F.col(c.name), F.lit("")).alias(c.name) if c.dataType.typeName() == "string" else F.col(c.name) for c in columns]
    return stored.where("readable").select(*typed), stored.where("NOT readable").select("file_name", F.col(UNREADABLE).alias("raw_record"))
