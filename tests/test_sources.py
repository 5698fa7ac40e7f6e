"""Workbook files and raw mail: decoding round trips on files the tests write."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from email.message import EmailMessage
from signalscope.sources import mime
from signalscope.sources.prompts import load_prompt_files, read_prompts


def _col_letters(i):
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx_bytes(rows, shared=True):
    """A minimal spreadsheet: the first row as shared strings, numbers as numbers."""
    strings, index = [], {}
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row, start=1):
            ref = f"{_col_letters(c)}{r}"
            if value is None:
                continue
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif shared:
                if value not in index:
                    index[value] = len(strings)
                    strings.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{index[value]}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>'
                   f'<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}'
                   '</sheetData></worksheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(
                f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_mime_attachments(spark):
    def message(mid, attachments):
        # made-up mail with spreadsheet attachments
        msg = EmailMessage()
        msg["Subject"] = "DOW30 signals"
        msg.set_content("see attached")
        for name, ctype, data in attachments:
            maintype, subtype = ctype.split("/")
            msg.add_attachment(data, maintype=maintype, subtype=subtype, filename=name)
        return (mid, msg.as_bytes())

    x = mime.XLSX_TYPE
    rows = [message("m1", [("notes.csv", "text/csv", b"a,b"), ("s.XLSX", x, b"upper"),
                           ("s.xlsx", x, b"first"), ("t.xlsx", x, b"second")]),
            message("m2", [("s.csv", "text/csv", b"a")])]
    df = spark.createDataFrame(rows, "message_id string, raw binary")
    got = [(r.message_id, r.file_name, bytes(r.payload), r.snapshot_id)
           for r in mime.workbook_attachments(df).collect()]
    assert got == [("m1", "s.xlsx", b"first", "m1/s.xlsx")]
    assert mime.mime_parts(df).filter("message_id = 'm1'").count() == 6


def test_prompt_folder(spark):
    folder = tempfile.mkdtemp(prefix="prompts-")
    with open(os.path.join(folder, "p.txt"), "wb") as f:
        f.write(b"First\r\nDo it.\r\n\r\nSecond\r\nDo more.\r\n")
    got = [(r.file_name, r.prompt_no, r.title) for r in
           read_prompts(load_prompt_files(spark, folder)).orderBy("prompt_no").collect()]
    assert got == [("p.txt", 1, "First"), ("p.txt", 2, "Second")]
