import datetime as dt
import json
import re

from quotematch.operators import bids as B

# An invented item file with a header, markers, junk and odd quantities.
ITEM_FILE = """
No | Part | Description | Qty
1 | AB-100-X | Rack switch | 12
2 | Canada | Services Delivery Region | 12
3 | Mexico | SELECTED REGION FOR SERVICES DELIVERY | 12
...
CD-7 | Patch cable | -3
5 | EF-9 | Tray | blue | 4
6 | GH-1 | Fan | 1,000
7 | IJ-2 | Rail | 2 |
8 | KL-3 | Bracket | 1_000
"""


def test_item_file_parsing(spark):
    files = spark.createDataFrame([("m1", ITEM_FILE), ("m2", "1 | Germany | services delivery region | 1\n2 | P | Q | 3"),
                                   ("m3", "no items here")], "source string, item_text string")
    rows = sorted((r.source, r.item_no, r.part_number, r.name, r.quantity, r.delivery_region)
                  for r in B.parse_item_lines(files, "source").collect())
    assert rows == [
        ("m1", 1, "AB-100-X", "Rack switch", 12, "Mexico"),
        ("m1", 2, "CD-7", "Patch cable", -3, None),
        ("m1", 3, "Tray", "blue", 4, None),
        ("m1", 4, "KL-3", "Bracket", 1000, None),
        ("m2", 1, "Germany", "services delivery region", 1, None),
        ("m2", 2, "P", "Q", 3, None),
    ]


def _python_validate(reply):
    """The reply rules written directly in Python, as a brute-force reference."""
    if reply is None:
        return "no reply", None, None
    try:
        data = json.loads(reply.strip())
    except ValueError:
        return "not json", None, None
    if not isinstance(data, dict) or "due_date" not in data or "items" not in data:
        return "missing fields", None, None
    due = data["due_date"]
    if due not in (None, ""):
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?", due) \
            if isinstance(due, str) else None
        ok = m is not None
        if ok:
            try:
                dt.date.fromisoformat(m.group(1))
            except ValueError:
                ok = False
            if m.group(2) and (int(m.group(2)) > 23 or int(m.group(3)) > 59 or (m.group(4) and int(m.group(4)) > 59)):
                ok = False
        if not ok:
            return "bad due_date", None, None
    if not isinstance(data["items"], list):
        return "items not a list", None, None
    for item in data["items"]:
        if not isinstance(item, dict) or not {"name", "quantity", "part_number"} <= item.keys():
            return "bad item", None, None
    date = None if due in (None, "") else dt.date.fromisoformat(due[:10])

    def text(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else json.dumps(v)

    def qty(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
            return int(v)
        return None

    items = [(text(i["name"]), qty(i["quantity"]), text(i["part_number"])) for i in data["items"]]
    return None, date, items


REPLIES = [
    None, "", "  ", '{"due_date": null, "items": []}', '[{"due_date": null}]', '```json\n{"due_date": null, "items": []}\n```',
    '{"items": []}', '{"due_date": "2026-04-07", "items": {"a": 1}}',
    '{"due_date": "2026-4-7", "items": []}', '{"due_date": "2026-02-30", "items": []}',
    '{"due_date": "2026-02-03T10:30", "items": []}', '{"due_date": "2026-02-03 25:00", "items": []}',
    '{"due_date": "", "items": [{"name": "A", "quantity": "12", "part_number": null}]}',
    '{"due_date": "2026-01-02", "items": [{"name": "A", "quantity": 12.0, "part_number": "P"}, {"name": "B", "quantity": -4, "part_number": "Q"}]}',
    '{"due_date": "2026-01-02", "items": [{"name": "A", "part_number": "P"}]}',
    '{"due_date": "2026-01-02", "items": ["A"]}',
    'Sure, here it is: {"due_date": null, "items": []}', '{"due_date": null, "items": [], "extra": 1}',
    '{"due_date": null, "items": [{"name": "caf\\u00e9", "quantity": "x", "part_number": "P"}]}',
    '{"due_date": 5, "items": []}', '{"due_date": null, "items": [', '\n {"due_date": null, "items": []} \n',
    '{"due_date": 5, "due_date": null, "items": [{"name": "A", "name": {"b": [1, 2]}, "quantity": 1, "part_number": null}]}',
    '{"due_date": null, "items": [{"name": "A", "quantity": "12\\n", "part_number": "P"}]}',
]


class ScriptedClient:
    """A made-up chat client: a chatty first answer for 'flaky', failures for 'down'."""

    def chat(self, prompt: str) -> str:
        if "down" in prompt:
            raise RuntimeError("model unavailable")
        if "flaky" in prompt and "attempt-2" not in prompt:
            return "sorry, try again"
        return '{"due_date": "2026-03-03", "items": [{"name": "Fan", "quantity": 2, "part_number": "F-1"}]}'
