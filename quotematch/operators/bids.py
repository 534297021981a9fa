"""Structured bids: item file choice, line-item parsing, formats and routing.

Item files are pipe-separated ``No | Part | Description | Qty`` text.  A line
with three or more fields whose last field is an integer is valid; fields count
from the right (part number, name, quantity).  A valid line named
``services delivery region`` or ``selected region for services delivery`` (any
case) that follows an item is a marker: its part-number field becomes that
item's delivery region, the last marker winning.  Everything here is Spark
expressions over the file's lines.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import py_rstrip, py_strip, split_lines

MARKER_NAMES = ["services delivery region", "selected region for services delivery"]
ITEM_FILE_TAG = "line_items"
# An integer quantity: optional sign, ASCII digits, single underscores between digits.
QUANTITY_PATTERN = r"^[+-]?[0-9]+(_[0-9]+)*$"

ITEM_FIELDS = ["item_no", "name", "part_number", "quantity", "delivery_region"]


def chosen_item_file(attachments: Column) -> Column:
    """First attachment that is a usable item file, or NULL.

    ``attachments`` must be in position order (as ``mail.attachments_of`` gives).

    Usable: lower-cased filename contains ``line_items``, payload non-empty and
    valid UTF-8.  ``attachments`` is array<struct<filename, pos, payload>>.
    """
    usable = F.filter(
        attachments,
        lambda a: F.lower(a["filename"]).contains(ITEM_FILE_TAG)
        & (F.length(a["payload"]) > 0)
        & F.is_valid_utf8(a["payload"].cast("string")),
    )
    return F.try_element_at(usable, F.lit(1))


# More lines than a text can have.
MOST_LINES = 1 << 30
ITEM_TYPE = "array<struct<item_no:int,name:string,part_number:string,quantity:bigint,delivery_region:string>>"


def items_from_text(item_text) -> Column:
    """Line items of one item file, as an array ordered by item_no.

    The first valid line is an item, and so is every later one that is not a marker.
    An item's region is the part-number field of the last line before the next item,
    if that is not the item itself.  No shuffle, no window: each message's file is
    parsed where the message is, in time proportional to its length.
    """
    text = F.col(item_text) if isinstance(item_text, str) else item_text
    lines = split_lines(py_strip(text))
    fields = F.transform(lines, lambda line: F.transform(F.split(line, r"\|", -1), lambda f: py_strip(f)))
    valid = F.filter(
        fields,
        lambda f: (F.size(f) >= 3) & F.try_element_at(f, F.lit(-1)).rlike(QUANTITY_PATTERN)
        & F.regexp_replace(F.try_element_at(f, F.lit(-1)), "_", "").try_cast("bigint").isNotNull(),
    )

    def row(f, i):
        name = F.try_element_at(f, F.lit(-2))
        return F.struct(
            name.alias("name"), F.try_element_at(f, F.lit(-3)).alias("part_number"),
            F.regexp_replace(F.try_element_at(f, F.lit(-1)), "_", "").try_cast("bigint").alias("quantity"),
            ((i == 0) | ~F.lower(name).isin(MARKER_NAMES)).alias("is_item"),
        )

    def items(rows):
        following = F.slice(rows, F.lit(2), F.lit(MOST_LINES))
        with_next = F.zip_with(rows, following, lambda r, after: F.struct(
            F.when(~r["is_item"], r["part_number"]).alias("region"),
            F.coalesce(after["is_item"], F.lit(True)).alias("is_last")))
        pairs = F.zip_with(
            F.filter(rows, lambda r: r["is_item"]), F.filter(with_next, lambda r: r["is_last"]),
            lambda item, last: F.struct(item.alias("item"), last["region"].alias("region")))
        return F.transform(pairs, lambda p, i: F.struct(
            (i + 1).cast("int").alias("item_no"), p["item"]["name"].alias("name"),
            p["item"]["part_number"].alias("part_number"), p["item"]["quantity"].alias("quantity"),
            p["region"].alias("delivery_region")))

    # The outer one-element array makes the rows a variable, so that they are parsed once.
    parsed = F.transform(F.array(F.transform(valid, row)), items)[0].cast(ITEM_TYPE)
    return F.coalesce(parsed, F.array().cast(ITEM_TYPE))


def parse_item_lines(files: DataFrame, key: str = "source") -> DataFrame:
    """Line items of item files: ``files`` has ``key`` and ``item_text`` (string).

    Output: key, item_no (from 1), part_number, name, quantity, delivery_region.
    """
    exploded = files.select(key, F.explode(items_from_text("item_text")).alias("i"))
    return exploded.select(key, "i.item_no", "i.part_number", "i.name", "i.quantity", "i.delivery_region")


def item_struct() -> Column:
    return F.struct(*[F.col(c) for c in ITEM_FIELDS])


def collect_items(items: DataFrame, key: str) -> DataFrame:
    """One row per key with ``items`` ordered by item_no."""
    return items.groupBy(key).agg(F.array_sort(F.collect_list(item_struct())).alias("items"))


# --- formats -------------------------------------------------------------------


def sewp_bids(messages: DataFrame) -> DataFrame:
    """Bids whose items stand in an attached item file."""
    item_text = F.col("item_file.payload").cast("string")
    return messages.select("message_id", "due_date", items_from_text(item_text).alias("items"))


# A line '- 3 x Fan Tray (PN RS-7)' of a message body, and the part number at its end.
LISTED_ITEM = r"(?s)^- ([0-9]{1,18}) x (.*)$"
LISTED_PART = r"(?s)^(.*) \(PN (.*)\)$"


def listed_items(text: Column) -> Column:
    """Items that a message body lists as ``- quantity x name (PN part number)``.

    The part number may be missing.  Other lines are skipped.
    """
    lines = F.transform(F.split(F.concat(F.lit(""), text), "\n", -1), py_rstrip)
    listed = F.filter(lines, lambda line: line.rlike(LISTED_ITEM))

    def item(line: Column, i: Column) -> Column:
        rest = F.regexp_extract(line, LISTED_ITEM, 2)
        has_part = rest.rlike(LISTED_PART)
        return F.struct(
            (i + 1).cast("int").alias("item_no"),
            py_strip(F.when(has_part, F.regexp_extract(rest, LISTED_PART, 1)).otherwise(rest)).alias("name"),
            F.when(has_part, py_strip(F.regexp_extract(rest, LISTED_PART, 2))).alias("part_number"),
            F.regexp_extract(line, LISTED_ITEM, 1).cast("long").alias("quantity"),
            F.lit(None).cast("string").alias("delivery_region"))

    return F.coalesce(F.transform(listed, item).cast(ITEM_TYPE), F.array().cast(ITEM_TYPE))


def gsa_bids(messages: DataFrame) -> DataFrame:
    """Bids whose items are listed in the plain text of the body."""
    return messages.select("message_id", "due_date", listed_items(F.col("plain_text")).alias("items"))


# An extractor takes messages (message_id, text, plain_text, due_date, item_file) and returns
# their bids (message_id, due_date, items).
Extractor = Callable[[DataFrame], DataFrame]
# Extractors by the source type of the mailbox.  Jobs take further formats as an argument.
FORMATS: dict[str, Extractor] = {"SEWP": sewp_bids}
MODEL = "llm"


def parser_for(source_type: Column, formats: Mapping[str, Extractor] = FORMATS) -> Column:
    """The format, in lower case, that the source type in upper case names; else 'llm'."""
    named = F.upper(source_type)
    return F.when(named.isin(*formats), F.lower(named)).otherwise(F.lit(MODEL))


def structured_bids(messages: DataFrame, formats: Mapping[str, Extractor] = FORMATS) -> DataFrame:
    """Bids of all messages whose ``parser`` is one of the formats, each by its extractor."""
    found = [extract(messages.where(F.col("parser") == name.lower())).select(
        "message_id", F.lit(name.lower()).alias("parser"), "due_date", "items") for name, extract in formats.items()]
    return reduce(DataFrame.unionByName, found)
