"""Attachment text by file suffix.

Suffixes are tested case-sensitively: ``.pdf`` gives the text of its pages (non-
empty pages joined by newlines), ``.xlsx`` the first sheet as lines of
space-separated cells, anything else no text.  Extraction runs inside the mail
decode pass (``operators.mime``) or, for attachment tables, in an Arrow-batched
pandas UDF over (filename, payload); a file that cannot be read gives '' and an
``error``, never a failed job.  PDF reading needs the optional ``pypdf`` package;
spreadsheets are read with the standard library (an ``.xlsx`` file is a zip of
XML parts).
"""

from __future__ import annotations

import io
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_TYPE = T.StructType([T.StructField("text", T.StringType()), T.StructField("error", T.StringType())])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _pdf_text(payload: bytes) -> str:
    try:
        from pypdf import PdfReader
    except ImportError as exc:
        raise RuntimeError("no PDF reader installed (pypdf)") from exc
    reader = PdfReader(io.BytesIO(payload))
    pages = [(page.extract_text() or "") for page in reader.pages]
    return "\n".join(p for p in pages if p)


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    first = book.find("m:sheets/m:sheet", _NS)
    if first is None:
        raise ValueError("workbook has no sheets")
    rel_id = first.attrib.get(_REL_NS)
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.attrib.get("Id") == rel_id:
            target = rel.attrib["Target"].lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def _xlsx_text(payload: bytes) -> str:
    with zipfile.ZipFile(io.BytesIO(payload)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
        lines = []
        for row in sheet.iter(f"{{{_NS['m']}}}row"):
            cells = []
            for c in row.findall("m:c", _NS):
                kind = c.attrib.get("t")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    value = "" if v is None or v.text is None else v.text
                    if kind == "s" and value:
                        value = shared[int(value)]
                cells.append(value)
            lines.append(" ".join(cells))
        return "\n".join(lines)


# Extractors by case-sensitive file-name suffix.
EXTRACTORS = {".pdf": _pdf_text, ".xlsx": _xlsx_text}


def has_extractor_for(filename: str) -> bool:
    return any(filename.endswith(suffix) for suffix in EXTRACTORS)


def extract_text(filename: str | None, payload: bytes | None) -> tuple[str, str | None]:
    """(text, error) of one attachment."""
    name = filename or ""
    for suffix, extractor in EXTRACTORS.items():
        if name.endswith(suffix):
            try:
                return extractor(payload or b""), None
            except Exception as exc:  # unreadable documents are row errors
                return "", f"{type(exc).__name__}: {exc}".strip()
    return "", "unsupported"


@F.pandas_udf(RESULT_TYPE)
def _extract_udf(filenames: pd.Series, payloads: pd.Series) -> pd.DataFrame:
    results = [extract_text(f, p) for f, p in zip(filenames, payloads)]
    return pd.DataFrame({"text": [r[0] for r in results], "error": [r[1] for r in results]})


def attachment_text(filename, payload) -> Column:
    """struct<text, error> for an attachment; only readable suffixes ship their bytes."""
    f = F.col(filename) if isinstance(filename, str) else filename
    p = F.col(payload) if isinstance(payload, str) else payload
    return _extract_udf(f, F.when(has_extractor(f), p))


def has_extractor(filename) -> Column:
    f = F.col(filename) if isinstance(filename, str) else filename
    cond = F.lit(False)
    for suffix in EXTRACTORS:
        cond = cond | f.endswith(suffix)
    return cond
