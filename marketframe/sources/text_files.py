"""Read directories of small text files into a DataFrame, one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.ranking import with_global_row_number


def read_text_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively read files matching a glob, returning `file_id`, `file_path` and UTF-8 `body`.

    IDs are assigned in path order, so path order determines precedence when files conflict.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    decoded_df = files_df.select(
        F.col("path").alias("file_path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
    return with_global_row_number(decoded_df, "file_id", ["file_path"]).select(
        "file_id", "file_path", "body"
    )
