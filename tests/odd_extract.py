"""Generate a small edge-case extract with frequent nulls, duplicates, ties and malformed text.

All people, addresses and corrupt files are synthetic test data. Values are sampled from short
lists to force every kind of collision between rows.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hirelake import schemas

ROW_COUNTS = {
    "jobs": 60,
    "candidates": 90,
    "education": 80,
    "applications": 400,
    "workflow_events": 1500,
    "application_updates": 150,
    "job_updates": 30,
    "raw_files": 60,
    "volume_history": 5,
}

_STATUSES = [
    *("Applied", "Screening", "Interview", "Offer", "Hired", "Hired", "On Hold") * 2,
    *("Rejected", "Withdrawn", "hired", "Hired ", "", None),
]
_SKILLS = [
    "sql",
    " SQL ",
    "Welding",
    "résumés",
    'say "hi"',
    "a\\b",
    "tab\there",
    "",
    " ",
    None,
]
_VALUES_BY_COLUMN = {
    "title": ["Clerk", "Clerk, Night", 'The "Boss"', "Köchin", "x" * 5000, "", None],
    "department": [
        "Sales",
        "sales",
        "Sales ",
        "Labs",
        "Ünit",
        "Zed",
        "𝒜rt",
        "ﬁnance",
        "",
        None,
    ],
    "status": ["Open", "Open", "Open", "open", "Open ", "Closed", None],
    "first_name": ["Ada", "Zoë", "Zoë", "李", " ", None],
    "last_name": ["Example", "O'Sample", "Jr.", "", None],
    "degree": ["Master", " master ", "Bachelor", "Doctorate", "", None],
    "institution": ["North College", "South, Upper", None],
    "graduation_year": ["2015", "2015.0", "pending", None],
    "channel": ["Referral", "referral", "Agency", "", None],
    "old_status": _STATUSES,
    "new_status": _STATUSES,
}
_DATE_FORMATS = [
    *("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y") * 2,
    *(
        "%Y-%-m-%-d",
        "%-m/%-d/%Y",
        "%-d-%B-%Y",
        " %Y-%m-%d ",
        "%Y-%m-%dT23:59:59.5-07:00",
    ),
    *("%m/%d/%Y 08:00:00", " %d-%b-%Y 08:00"),
]
_INVALID_DATES = [
    None,
    "",
    "n/a",
    "2024-02-30",
    "01/05/24",
    "2024/03/05",
    "11-Sept-2024",
    "13/01/2024",
]
_START_DATE = date(2024, 2, 20)


class _ColumnValueGenerator:
    """Generate random column values, dispatching on the column name."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.serials = iter(self.random.sample(range(1, 1000), 999))

    def row(self, table: str) -> dict:
        if table == "raw_files":
            return self.raw_file()
        return {column: self.value(column) for column in schemas.TABLES[table].names}

    def value(self, column: str):
        if column in _VALUES_BY_COLUMN:
            return self.pick(_VALUES_BY_COLUMN[column])
        if column in schemas.DATE_COLUMNS.values():
            return self.date_text()
        return getattr(self, column)()

    def key(self, prefix: str, cardinality: int) -> str | None:
        valid_key = f"{prefix}{self.random.randrange(cardinality)}"
        return self.pick(
            [valid_key] * 12 + [f"{prefix}0"] * 2 + [None, valid_key.upper(), ""]
        )

    def job_id(self) -> str | None:
        return self.key("j", 45)

    def candidate_id(self) -> str | None:
        return self.key("c", 60)

    def application_id(self) -> str | None:
        return self.key("a", 300)

    def update_id(self) -> int:
        return next(self.serials)

    def batch_no(self) -> int:
        return self.pick([1, 2, 3, 5, 10])

    def row_count(self) -> int:
        return self.pick([0, 333, 400, 500])

    def day(self) -> date:
        return _START_DATE + timedelta(
            days=self.random.randrange(25) * 7 + self.pick([0, 0, 1])
        )

    def date_text(self) -> str | None:
        text = self.day().strftime(self.pick(_DATE_FORMATS))
        return self.pick([text] * 6 + [text.upper(), self.pick(_INVALID_DATES)])

    def received_at(self) -> datetime:
        return datetime.combine(
            self.day(), self.pick([datetime.min, datetime.max]).time()
        )

    def email(self) -> str | None:
        address = f"p{self.random.randrange(70)}@example.org"
        return self.pick([address, address, f" {address.upper()}", "n/a", "", None])

    def phone(self) -> str | None:
        number = f"555-01{self.random.randrange(70):02}"
        return self.pick([number, f"({number})", number[1:], "0", None])

    def skills(self) -> list | None:
        sampled_skills = self.random.choices(_SKILLS, k=self.random.randrange(5))
        return self.pick([sampled_skills] * 6 + [None])

    def address(self) -> dict | None:
        area = self.pick([{"province": "North", "country": None}, None])
        return self.pick(
            [{"city": "Town", "area": area}, {"city": None, "area": area}, None]
        )

    def raw_file(self) -> dict:
        feed = self.pick([*schemas.BUSINESS_TABLES, "applications", "workflow_events"])
        records = [self.row(feed) for _ in range(self.pick([0, 1, 20, 60]))]
        if feed == "candidates":
            valid_json = json.dumps(list(map(self.drifted, records)), indent=1)
            content = self.pick(
                [valid_json] * 5 + [valid_json[:-1], "", "[1]", "{}", "[{}, null]"]
            )
        else:
            line_ending = self.pick(["\n", "\r\n"])
            content = line_ending.join(self.lines(feed, records)) + self.pick(
                [line_ending, ""]
            )
        return {
            "file_id": next(self.serials),
            "feed": self.pick([feed] * 15 + [feed.upper()]),
            "received_at": self.received_at(),
            "content": content,
        }

    def lines(self, feed: str, records: list[dict]) -> list[str]:
        if feed == "workflow_events":
            return list(map(self.json_line, records))
        return [",".join(schemas.TABLES[feed].names), *map(self.csv_line, records)]

    def drifted(self, record: dict) -> dict:
        dropped_keys = ["received_at", self.pick([*record, *[None] * 20])]
        retained_fields = {
            key: value for key, value in record.items() if key not in dropped_keys
        }
        return {
            **retained_fields,
            **self.pick([{}, {}, {"Extra": {"a": [1]}}, {"EMAIL": None}]),
        }

    def json_line(self, record: dict) -> str:
        line = json.dumps(self.drifted(record), ensure_ascii=self.pick([True, False]))
        malformed_line = self.pick(
            [line[:-3], line + "x", line + line, f"[{line}]", "null", "oops", ""]
        )
        return self.pick([line] * 6 + [malformed_line])

    def csv_line(self, record: dict) -> str:
        fields = list(map(self.csv_field, record.values()))
        return ",".join(
            self.pick([fields] * 8 + [fields[:2], [*fields, ""], [*fields, "x"], []])
        )

    def csv_field(self, value: str | None) -> str:
        text = value or ""
        quoted = '"' + text.replace('"', '""') + '"'
        return quoted if "," in text or '"' in text else self.pick([text, text, quoted])


def write_edge_case_extract(output_dir: Path, seed: int = 1, scale: int = 1) -> Path:
    """Write every table to ``output_dir`` as Parquet. A ``scale`` of 0 produces empty tables."""
    generator = _ColumnValueGenerator(seed)
    for table, row_count in ROW_COUNTS.items():
        rows = [generator.row(table) for _ in range(row_count * scale)]
        schema = to_arrow_schema(schemas.TABLES[table])
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return output_dir
