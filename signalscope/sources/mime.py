"""Raw mail messages split into MIME parts, with attachment bytes.

``mime_parts`` parses each message (a ``raw`` binary column) with the standard
``email`` parser inside ``mapInPandas`` and returns one row per part in document
order.  ``workbook_attachments`` then picks, per message, the first part the intake
accepts (spreadsheet content type and a case-sensitive '.xlsx' name).
"""

from __future__ import annotations

import email
from collections.abc import Iterator
from email import policy

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalscope.operators.mail import XLSX_TYPE

PART_SCHEMA = ("message_id string, part_no int, content_type string, file_name string, "
               "size_bytes bigint, payload binary")


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for message_id, raw in zip(batch["message_id"], batch["raw"]):
            if raw is None:
                continue
            out = []
            message = email.message_from_bytes(bytes(raw), policy=policy.default)
            for i, part in enumerate(message.walk()):
                payload = None if part.is_multipart() else part.get_payload(decode=True)
                out.append((message_id, i, part.get_content_type(), part.get_filename(),
                            len(payload) if payload is not None else 0, payload))
            yield pd.DataFrame(out, columns=["message_id", "part_no", "content_type", "file_name",
                                             "size_bytes", "payload"])


def mime_parts(messages: DataFrame) -> DataFrame:
    """One row per MIME part of every message (message_id, raw)."""
    return messages.select("message_id", "raw").mapInPandas(_parts, PART_SCHEMA)


def _first_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for parts in _parts(batches):
        accepted = parts[(parts["content_type"] == XLSX_TYPE) & parts["file_name"].str.endswith(".xlsx").eq(True)]
        yield accepted.drop_duplicates("message_id")


def workbook_attachments(messages: DataFrame) -> DataFrame:
    """Per message the first accepted spreadsheet part with its bytes (``payload``).

    The part is chosen where the message is parsed, so no bytes are shuffled.
    """
    return (messages.select("message_id", "raw").mapInPandas(_first_workbooks, PART_SCHEMA)
            .withColumn("snapshot_id", F.concat_ws("/", "message_id", "file_name")))
