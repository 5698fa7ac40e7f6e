"""Report prompt files: blocks separated by blank lines, the first line a title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalscope.functions.text import strip_ws


def load_prompt_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as (file_name, text), each file whole."""
    return (spark.read.text(path, wholetext=True)
            .select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                    F.col("value").alias("text")))


def read_prompts(prompt_files: DataFrame) -> DataFrame:
    """Split each file into numbered prompts.

    CRLF becomes LF, the text is split on blank lines, each piece is stripped and
    empty pieces are dropped.  ``title`` is the piece's first line as written.
    """
    text = F.regexp_replace("text", "\r\n", "\n")
    pieces = F.filter(F.transform(F.split(text, "\n\n"), lambda p: strip_ws(p)),
                      lambda p: p != "")
    return (prompt_files.select("file_name", F.posexplode(pieces).alias("i", "prompt_text"))
            .select("file_name",
                    (F.col("i") + 1).cast("int").alias("prompt_no"),
                    F.substring_index("prompt_text", "\n", 1).alias("title"),
                    "prompt_text"))
