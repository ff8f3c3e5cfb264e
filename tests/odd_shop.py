"""A small dataset that is far dirtier and more skewed than real data.

All of the data, including the corrupted text, is synthetic.
"""

import csv
import io
import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests import building as build
from tillflow.schemas import FILE_LINES, LISTING_LINKS, MESSAGES, REVIEWS, SALES

NAN, INF = float("nan"), float("inf")

SCHEMAS = {
    "invoice_lines": SALES,
    "prepared_reviews": REVIEWS,
    "invoice_messages": MESSAGES,
    "review_messages": MESSAGES,
    "invoice_csv_lines": FILE_LINES,
    "review_jsonl_lines": FILE_LINES,
    "buyer_reviews": REVIEWS,
    "listing_links": LISTING_LINKS,
}

BOUNDARY_DATES = [
    date(2009, 12, 31),
    date(2010, 1, 1),
    date(2011, 12, 31),
    date(2012, 1, 1),
    None,
]
EDGE_CASE_CUSTOMER_IDS = ["", None, " 7", "7.0", "  "]
EDGE_CASE_PRODUCT_NAMES = [
    "",
    None,
    " blue  mug ",
    'CRÈME 9", LARGE',
    "ＷＩＤＥ",
    "😀 MUG",
    "A3",
    "LONG " * 400,
]
COUNTRIES = ["France", "France", "France", "france", " France", "Åland", "", None]
EDGE_CASE_QUANTITIES = [None, 0, -1, -2, -(2**31), 2**31 - 1]
EDGE_CASE_RAW_QUANTITIES = [
    4,
    "-2.9",
    " 7 ",
    "1e2",
    "6 pcs",
    "1d",
    "NaN",
    "3000000000",
    None,
]
EDGE_CASE_PRICES = [-0.0, -1.5, 5e-5, NAN, INF, 1e15]
EDGE_CASE_RATINGS = [None, NAN, INF, 0.0, 10.0, 3.5, 2.5]
EDGE_CASE_TIMESTAMPS = [
    "02/03/2011 04:05",
    "2/30/2011 1:00",
    "1/1/11 1:00",
    "1/1/2011",
    "",
]
MALFORMED_JSON = [
    "",
    "  ",
    "{}",
    "[1]",
    "null",
    "text",
    '{"a": 1} tail',
    '{"a": 1}{}',
    "{'a': 1}",
]
REVIEW_SENTENCES = [
    "It arrived broken.",
    "Don't buy it!<br />Never again.",
    "Très élégant 😍",
    "手作り no. 3<BR />well made",
    "Well\tmade,\nwell packed.",
]


class EdgeCaseGenerator:
    """Generates random rows with a high rate of edge-case values in every field."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def mostly(self, default: object, *edge_cases: object) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.15 else default
        )

    def customer(self) -> object:
        customer_id = (
            "7" if self.random.random() < 0.35 else str(self.random.randrange(30))
        )
        return self.mostly(customer_id, *EDGE_CASE_CUSTOMER_IDS)

    def day(self) -> date:
        return date(2011, 12, 31) - timedelta(
            days=int(self.random.triangular(0, 730, 0))
        )

    def invoice(self, invoice_no: int, size: int) -> list[dict]:
        customer_id = self.customer()
        invoice_date = self.day()
        country = self.random.choice(COUNTRIES)
        product_ids = [int(self.random.expovariate(1 / 12)) for _ in range(size)]
        bundle = [0, 1, 2, 3] if invoice_no % 5 == 0 else []
        return [
            build.make_sale(
                invoice_no=self.mostly(str(invoice_no), "", None, f" {invoice_no}"),
                stock_code=self.mostly(f"A{product_id}", "", None, f" a{product_id}"),
                description=self.mostly(
                    f"ITEM {product_id}", f"item {product_id}", *EDGE_CASE_PRODUCT_NAMES
                ),
                quantity=self.mostly(self.random.randint(1, 9), *EDGE_CASE_QUANTITIES),
                invoice_date=self.mostly(invoice_date, *BOUNDARY_DATES),
                unit_price=self.mostly(
                    1.1 * (product_id % 4 + invoice_no % 3), *EDGE_CASE_PRICES
                ),
                customer_id=customer_id,
                country=country,
            )
            for product_id in product_ids + bundle
        ]

    def review(self) -> dict:
        timestamp_ms = build.milliseconds(self.day()) + self.random.choice([-1, 0, 1])
        return build.review(
            rating=self.mostly(float(self.random.choice("123455")), *EDGE_CASE_RATINGS),
            title=self.mostly("Fine", None, "", "BAD"),
            text=self.mostly(
                " ".join(self.random.sample(REVIEW_SENTENCES, 2)),
                None,
                "",
                "long " * 5000,
            ),
            images=self.mostly(
                "[]", None, "", '[{"url":"a"},{"url":"b"}]', "[1", "{}", "[1] tail"
            ),
            asin=self.mostly(f"B{self.random.randrange(4)}", None, ""),
            parent_asin=self.mostly(f"P{self.random.randrange(6)}", None, ""),
            user_id=self.mostly(self.customer(), "outsider"),
            timestamp_ms=self.mostly(
                timestamp_ms, None, 0, -1, timestamp_ms // 1000, 1_300_000_000_000
            ),
            helpful_vote=self.mostly(0, None, -1, 7),
            verified_purchase=self.mostly(True, False, None),
        )

    def sent_sale(self, invoice_no: int) -> dict:
        day = self.day()
        timestamp = f"{day.month}/{day.day}/{day.year} {self.random.randrange(24)}:05"
        edge_case_timestamps = [f"{timestamp}:59", *EDGE_CASE_TIMESTAMPS]
        payload = build.make_sale_payload(
            InvoiceNo=self.mostly(str(invoice_no), invoice_no, "", None),
            Description=self.mostly(
                f"ITEM {self.random.randrange(14)}", *EDGE_CASE_PRODUCT_NAMES
            ),
            Quantity=self.mostly("3", *EDGE_CASE_RAW_QUANTITIES),
            InvoiceDate=self.mostly(
                timestamp,
                "12/1/2010 11:00",
                "1/1/2011 24:00",
                None,
                *edge_case_timestamps,
            ),
            UnitPrice=self.mostly(
                "2.50", 1.25, "2,50", "£2", " 3", "NaN", "inf", "", None
            ),
            CustomerID=self.mostly(self.customer(), 7),
            Country=self.random.choice(COUNTRIES),
        )
        return json.loads(payload)

    def sent_review(self) -> dict:
        fields = {
            name.removesuffix("_ms"): value for name, value in self.review().items()
        }
        return fields | {
            "rating": self.mostly(
                self.random.randint(1, 5), "5", None, 0.5, 4.5, [5], "NaN"
            ),
            "images": self.mostly([], [{"url": "a", "kind": "é"}], None),
            "user_id": self.mostly(fields["user_id"], 7),
            "helpful_vote": self.mostly(1, 1.0, "1"),
            "verified_purchase": self.mostly(True, "true", 1),
            "source": {"app": "phone"},
        }

    def as_json(self, fields: dict) -> str:
        text = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
        return self.mostly(text, text[:-9], f" {text}\t", text.lower(), *MALFORMED_JSON)

    def as_csv(self, fields: dict) -> str:
        values = list(fields.values())
        buffer = io.StringIO()
        cells = self.mostly(values, values[:5], [*values, ""], [])
        csv.writer(buffer, lineterminator="").writerow(cells)
        return buffer.getvalue()

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def topic(self, payloads: list[str]) -> list[dict]:
        minute_offsets = [0, 30, 60, 61, 91, 122, 720 * 60, 720 * 60 + 30, 60_000]
        return [
            build.make_message(
                3 * i,
                payload,
                build.NOON + timedelta(minutes=self.random.choice(minute_offsets)),
            )
            for i, payload in enumerate(self.with_copies([*payloads, None]))
        ]

    def buyer_review(self, line: dict) -> dict:
        invoice_date = line["invoice_date"]
        delay = timedelta(days=self.random.choice([-1, 0, 9, 60, 61]))
        parent_asin = f"{line['description']}/{self.random.randrange(3)}"
        return self.review() | {
            "user_id": line["customer_id"],
            "parent_asin": self.mostly(parent_asin, None, ""),
            "timestamp_ms": invoice_date and build.milliseconds(invoice_date + delay),
        }

    def link(self, link_id: int, line: dict) -> dict:
        description = self.random.choice([line["description"], "NEVER SOLD", "", None])
        return {
            "link_id": link_id,
            "parent_asin": f"{line['description']}/0",
            "description": description,
        }

    def tables(self) -> dict[str, list[dict]]:
        invoice_sizes = [400, 60, 50, 40, 30, 30] + [
            self.random.randint(1, 8) for _ in range(150)
        ]
        lines = [
            line
            for invoice_no, size in enumerate(invoice_sizes)
            for line in self.invoice(invoice_no, size)
        ]
        sale_payloads = [self.sent_sale(140 + i // 8) for i in range(300)]
        review_payloads = [self.sent_review() for _ in range(120)]
        return {
            "invoice_lines": self.with_copies(lines) + [{"unit_price": 0.0}] * 3,
            "prepared_reviews": self.with_copies([self.review() for _ in range(120)]),
            "invoice_messages": self.topic([*map(self.as_json, sale_payloads)]),
            "review_messages": self.topic([*map(self.as_json, review_payloads)]),
            "invoice_csv_lines": build.make_file_lines(
                [build.CSV_HEADER, *map(self.as_csv, sale_payloads)]
            ),
            "review_jsonl_lines": build.make_file_lines(
                map(self.as_json, review_payloads)
            ),
            "buyer_reviews": self.with_copies([*map(self.buyer_review, lines)]),
            "listing_links": [
                self.link(*indexed_line) for indexed_line in enumerate(lines[-30:])
            ],
        }


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build.make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> str:
    return write_dataset(output_dir, EdgeCaseGenerator(seed).tables())


def write_empty_dataset(output_dir: Path) -> str:
    return write_dataset(output_dir, {})
