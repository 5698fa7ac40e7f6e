"""Mail intake: tagged unread messages, their workbook attachment and landing names.

The mailbox arrives as a table (one row per fetch of a message, with its MIME part
list); fetching the same message again gives an identical row, so messages are
deduplicated on ``message_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

XLSX_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"

INTAKE_COLUMNS = ["message_id", "received_at", "file_name", "landing_name", "snapshot_id"]


def distinct_messages(mailbox: DataFrame) -> DataFrame:
    """One row per message; repeated fetches are copies."""
    return mailbox.dropDuplicates(["message_id"])


def filter_mail(mailbox: DataFrame, tag: str = "DOW30") -> DataFrame:
    """Unread messages whose subject contains ``tag`` in any case."""
    unread = F.array_contains("labels", "UNREAD")
    tagged = F.coalesce(F.lower("subject").contains(tag.lower()), F.lit(False))
    return distinct_messages(mailbox.filter(unread & tagged))


def signal_mail(mailbox: DataFrame, tag: str = "DOW30") -> DataFrame:
    return filter_mail(mailbox, tag).select("message_id", "thread_id", "received_at", "subject")


def first_workbook_part(parts="parts"):
    """The first part (by part_no) that is an ``.xlsx`` file of the spreadsheet type.

    The name test is case-sensitive, so '.XLSX' and unnamed parts are refused.
    """
    accepted = F.filter(parts, lambda p: (p["content_type"] == XLSX_TYPE)
                        & F.coalesce(p["file_name"].endswith(".xlsx"), F.lit(False)))
    return F.try_element_at(F.array_sort(accepted), F.lit(1))


def extract_attachments(messages: DataFrame) -> DataFrame:
    """Per message its accepted workbook part; messages without one give nothing."""
    part = first_workbook_part()
    return (messages.select("message_id", "received_at", part.alias("p"))
            .filter(F.col("p").isNotNull())
            .select("message_id", "received_at", "p.part_no", "p.file_name", "p.size_bytes",
                    F.concat_ws("/", "message_id", "p.file_name").alias("snapshot_id")))


def stamped_name(file_name, received_at):
    """``name_yyyyMMddHHmmss.xlsx``: the arrival time inserted before the extension."""
    stamp = F.date_format(received_at, "yyyyMMddHHmmss")
    return F.regexp_replace(file_name, r"\.xlsx$", F.concat(F.lit("_"), stamp, F.lit(".xlsx")))


def landing_names(attachments: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Give each attachment a landing name unique among all messages sharing its name.

    The earliest message for a name (by received_at, then message_id) keeps the name,
    unless a message in ``landed``, from earlier runs, has it already, even one received
    later; the others get their arrival time.  The first is found with a min aggregate,
    which combines map-side, so a file name used by very many messages stays cheap.
    """
    pool = attachments.select("file_name", F.lit(1).alias("run"), "received_at", "message_id")
    if landed is not None:
        pool = pool.unionByName(landed.select("file_name", F.lit(0).alias("run"), "received_at", "message_id"))
    first = (pool.groupBy("file_name")
             .agg(F.min(F.struct("run", "received_at", "message_id")).alias("first")))
    named = attachments.join(first, "file_name")
    is_first = ((F.col("first.received_at") == F.col("received_at"))
                & (F.col("first.message_id") == F.col("message_id")))
    landing = F.when(is_first, F.col("file_name")).otherwise(
        stamped_name(F.col("file_name"), F.col("received_at")))
    return named.withColumn("landing_name", landing).drop("first")


def attachment_intake(mailbox: DataFrame, tag: str = "DOW30",
                      landed: DataFrame | None = None) -> DataFrame:
    """Admitted messages with their workbook attachment and landing name.

    ``landed`` is the register of earlier runs: its messages are not admitted again
    and their file names count when making names unique.
    """
    tagged = filter_mail(mailbox, tag)
    if landed is not None:
        tagged = tagged.join(landed.select("message_id"), "message_id", "left_anti")
    return landing_names(extract_attachments(tagged), landed).select(*INTAKE_COLUMNS)
