"""Small input tables covering edge cases: nulls, ties, boundary values, hot keys and values near type limits.

All names, addresses and malformed records are synthetic.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from tallyhouse.sources.tables import SCHEMAS, table_path
from tests.support import write_parquet

NAN, INFINITY = float("nan"), float("inf")

NAMES = [
    *(
        "ada quill",
        "ADA QUILL",
        " Ada\tQuill ",
        "ada quill",
        "Bo",
        "o'neil mc-tavish",
        "élan  vital",
        "жанна дарк",
    ),
    *(
        "カナ　タロ",
        "𝒜stral 😀 name",
        "ｚ wide",
        "two\nlines",
        "",
        "   ",
        "Unknown",
        "9th 'tis #x",
    ),
]
EMAILS = [
    *(
        "ada@mail.example",
        "ADA@mail.example",
        "a@b.c",
        "no-at.example",
        "two@@at.example",
        "x@y@z.example",
        "tail@",
    ),
    *(
        "@head.example",
        " pad@mail.example",
        "break@mail.example\n",
        "",
        "ü@mail.example",
    ),
]
DATE_STRINGS = [
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 ",
        " 2024-01-05",
        "2024-01-05T10",
        "2024-01-05\n",
        "2024",
    ),
    *(
        "20240105",
        "05/01/2024",
        "",
        "unknown",
        "2024-12-31",
        "2025-01-01",
        "2019-12-31",
        "2021-01-15",
        "1500-03-01",
    ),
]
AMOUNTS = [
    *(
        0.0,
        -0.0,
        -5.5,
        0.005,
        1.005,
        2.5,
        -2.5,
        3.5,
        100.0,
        150.0,
        199.995,
        200.0,
        400.0,
        500.0,
        500.01,
        1000.0,
    ),
    *(100_000.0, 100_000.01, 1e15, 1e17, NAN, INFINITY, -INFINITY),
]
COUNTRIES = [
    "Canada",
    "Germany",
    "usa",
    " UK ",
    "",
    "  ",
    "a/b=c%20",
    "Việt Nam",
    "01",
    "x" * 300,
]
NOTES = [
    "",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash",
    "ends with \\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo",
    "\r",
    "#1",
]

HEADER = "id,name,email,department,salary,age,hire_date"
CSV_LINES = [
    "1,Ada Quill,ada@mail.example,Sales,50000,30,2020-01-31",
    '9000000000,"Quill, Ada",NULL,,NULL,,',
    '3,"Ada \\"Q\\" Quill ",a@b.c, HR ,-1,+4,2020-02-29',
    '4,"",a@b.c,HR,1,2,2020-01-01',
    "5,Bo,bo@mail.example",
    "6,Bo,bo@mail.example,HR,1,2,2020-01-01,extra",
    "7,Bo,bo@mail.example,HR,tbd,30.5,2021-02-29",
    "8,Bo,bo@mail.example,HR,3000000000, 30,2021-2-3",
    "#9,Жанна,bo@mail.example,HR,1,2,2020-01-01",
    "",
    "  ",
    HEADER,
]
PSV_LINES = [
    "1|Quill, Ada|ada@mail.example|Sales|50000|30|31/01/2020",
    '2|"Ada | temp"|N/A||N/A||01/01/2020',
    "3|Bo|bo@mail.example|HR|7|30|N/A",
    "4|Bo|bo@mail.example|HR|NULL|30|01/01/2020",
    "x|Bo|bo@mail.example|HR|7|30|01/01/2020",
    "6|Bo|bo@mail.example|HR|7|30|2020-01-01",
    "7|Bo|bo@mail.example|HR|7|30|30/02/2020",
    "8|Bo|bo@mail.example|HR|7|30|01/01/2020|",
    "",
]
JSON_LINES = [
    '{"id": 9000000000, "name": "Ada \\u00e9 \\"Q\\" ", "salary": 5, "age": 30, "hire_date": "2020-02-29"}',
    '{"hire_date": null, "site": {"floor": [1]}, "id": -2, "email": "a@b.c", "department": ""}',
    '{"id": 3, "name": "Bo", "salary": "5", "age": 30.0, "hire_date": "2020-01-01"}',
    '{"id": 4, "salary": 3000000000, "name": "Bo", "age": 1}',
    '{"id": 5, "name": "Bo", "hire_date": "2020-1-1"}',
    '{"id": 6, "name": "Bo", "hire_date": 18000}',
    '{"id": 7, "salary": [1], "age": true, "name": "Bo"}',
    '{"id": 8, "name": "Bo", "salary": ""}',
    '{"id": 9, "name": "Bo"',
    '{"id": 10, "name": "B',
    '{"id": 11} trailing',
    '{"id": 12}, {"id": 13}',
    '[{"id": 14}]',
    "{'id': 15}",
    *("{}", "null", "17", " ", ""),
]


def _build_file_line_rows() -> list[tuple]:
    files = {
        "mixed.csv": [HEADER, *CSV_LINES, *CSV_LINES[:2]],
        "sound copy+1.csv": [HEADER, *CSV_LINES[:4], ""],
        "header_only.csv": [HEADER],
        "mixed.psv": [HEADER.replace(",", "|"), *PSV_LINES, *PSV_LINES[:1]],
        "mixed.jsonl": [*JSON_LINES, *JSON_LINES[:1]],
    }
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _parse_decimals(*values: str) -> list[Decimal]:
    return [Decimal(value) for value in values]


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick(
        typical_values: Sequence,
        edge_cases: Sequence = (),
        edge_case_rate: float = 0.15,
    ) -> object:
        return rng.choice(
            [None, *edge_cases] if rng.random() < edge_case_rate else typical_values
        )

    def pick_skewed_key(
        num_keys: int, format_key: Callable[[int], object] = int
    ) -> object:
        """Pick one of ``num_keys`` keys, or occasionally null. The first is a hot key with about a third of the rows."""
        return (
            format_key(0)
            if rng.random() < 0.35
            else pick([format_key(i) for i in range(num_keys)], (), 0.05)
        )

    def make_landing_rows(count: int, make_row: Callable[[], tuple]) -> list[tuple]:
        landing_dates = [
            date(2025, 1, 1),
            date(2025, 1, 7),
            date(2025, 1, 8),
            date(2025, 6, 30),
            date(2025, 12, 1),
        ]
        rows = [(*make_row(), rng.choice(landing_dates)) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def pick_amount() -> object:
        return pick([10.0, 99.99, 120.5, 250.0, 480.25, 999.0], AMOUNTS, 0.4)

    def pick_country() -> object:
        return pick(["USA", "USA", "UK"], COUNTRIES, 0.3)

    def pick_date_string() -> object:
        valid_dates = [
            f"{year}-0{month}-0{day}"
            for year in (2023, 2024)
            for month in (1, 2)
            for day in (1, 2, 3, 9)
        ]
        return pick(valid_dates, DATE_STRINGS, 0.25)

    def make_array(make_element: Callable[[], object]) -> object:
        return pick([[make_element() for _ in range(rng.randrange(5))]], (), 0.08)

    format_customer_id = "C{:02}".format
    format_product_id = "P{}".format
    format_employee_id = "E{}".format
    valid_emails = [f"user{i}@mail.example" for i in range(150)]
    dates = [date(2025, month, day) for month in (1, 2, 4) for day in (1, 15, 28)]
    edge_dates = [
        date(2019, 12, 31),
        date(2020, 1, 1),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ]
    prices = _parse_decimals("0.05", "9.99", "10.00", "120.50")
    edge_prices = _parse_decimals("0", "-0.01", "99999999.99")
    timestamps = [
        datetime(2024, 6, 30, 23, 59, 59, 999_999),
        datetime(2024, 7, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    time_strings = [
        "2024-01-31 00:00:00",
        "2023-01-01 23:59:59",
        "2024-02-29 12:00:00",
        "2024-03-10 02:30:00",
    ]
    edge_time_strings = [
        "2024-12-30 01:02:03",
        "2025-04-30 10:00:00",
        "1969-12-31 23:59:59",
        "2024-01-01 24:00:00",
    ]
    edge_time_strings += [
        "2024-01-01 10:00:60",
        "2023-02-29 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        "",
    ]

    def make_landing_customer() -> tuple:
        segment = pick(["Premium", "Standard", "Basic"], ["VIP", ""])
        return (
            pick_skewed_key(90),
            pick(NAMES, (), 0.05),
            pick(valid_emails, EMAILS),
            pick_country(),
            pick(dates, edge_dates),
            segment,
        )

    def make_landing_product() -> tuple:
        category = pick(["Books", "Toys", "Food", "Home"], ["books", ""])
        return (
            pick_skewed_key(30),
            pick(NAMES, (), 0.03),
            category,
            pick(prices, edge_prices),
            pick(prices, edge_prices, 0.05),
        )

    def make_landing_order() -> tuple:
        status = pick(
            ["completed"] * 6 + ["pending", "cancelled", "returned"],
            ["Completed", "completed "],
            0.05,
        )
        return (
            pick_skewed_key(200),
            pick(range(90), [999], 0.03),
            pick(dates, edge_dates),
            status,
            pick(prices, edge_prices),
        )

    def make_landing_order_item() -> tuple:
        discount = pick(
            _parse_decimals("0", "10", "33.33", "50"),
            _parse_decimals("100", "100.01", "-1"),
            0.1,
        )
        quantity = pick([1, 2, 3], [0, -1, 2**31 - 1], 0.05)
        return (
            pick(range(3000), (), 0.02),
            pick_skewed_key(200),
            pick_skewed_key(30),
            quantity,
            pick(prices, edge_prices, 0.05),
            discount,
        )

    def make_customer_profile(row_id: int) -> tuple:
        return (
            *(
                row_id,
                pick(
                    [format_customer_id(i) for i in range(60)], ["", "c01", "😀", "ｚ"]
                ),
                pick(NAMES),
            ),
            pick(valid_emails, EMAILS, 0.3),
            pick(
                ["+1 (555) 010-0000", "0123456789"],
                ["123456789", "++0123456789", "０123456789"],
            ),
            pick([24, 25, 30, 41], [-3, 0, 120, 121, 999], 0.3),
            pick(
                [40_000.0, 52_000.5, 60_000.0, 75_000.0],
                [-1.9, 0.0, 3e9, 2**31 - 0.5, NAN, INFINITY],
                0.3,
            ),
            *(
                pick_date_string(),
                pick([*timestamps, datetime(2023, 1, 2, 0, 0, 1)]),
                pick_country(),
                pick(["Hanoi", "HCM"], ["hcm"]),
            ),
            *(
                pick(["Gold", "Silver"], [""]),
                pick(["active", "inactive"], [*"abcdef", "Active", ""], 0.3),
            ),
        )

    def make_feed_order() -> tuple:
        return (
            *(
                pick_skewed_key(500, "O{}".format),
                pick([pick_skewed_key(70, format_customer_id)], [""], 0.05),
                pick(valid_emails, EMAILS),
            ),
            *(
                pick([pick_skewed_key(25, format_product_id)], [""], 0.05),
                pick_date_string(),
                pick_country(),
            ),
            *(
                pick(["Electronics", "Books"], ["Clothing", "books", ""]),
                pick([1, 2, 3], [0, -1, 2**31 - 1]),
            ),
            *(pick_amount(), pick_amount(), pick(["Online", "Store"], ["online"])),
            *(
                pick(
                    ["completed"] * 4 + ["pending"],
                    ["cancelled", "failed", "COMPLETED"],
                ),
                pick([None], NOTES, 0.3),
            ),
        )

    def make_basket_order(index: int) -> tuple:
        return (
            *(
                f"B{index}" + "x" * rng.choice([0, 0, 12]),
                pick_skewed_key(30, format_customer_id),
                pick(NAMES),
                pick(EMAILS),
            ),
            *(
                make_array(lambda: pick(["Pen", "pen", "Ink", "😀", "ｚ", ""])),
                make_array(pick_amount),
                pick(time_strings, edge_time_strings, 0.5),
            ),
            *(pick_country(), pick(["completed", "pending"])),
        )

    def make_employee(index: int) -> tuple:
        manager_id = (
            None
            if index < 2
            else format_employee_id(rng.choice([0, index - 1, index - 1, index - 1]))
        )
        return (
            *(
                format_employee_id(index),
                pick(NAMES),
                pick([29, 30, 34, 35]),
                pick(["Engineering"] * 2 + ["HR"], ["", "Solo"]),
            ),
            *(
                pick_country(),
                pick(
                    [50_000, 80_000, 80_001, 85_000, 85_001],
                    [-15, 0, 2**31 - 1, -(2**31)],
                ),
            ),
            pick(
                [manager_id],
                [format_employee_id(index), format_employee_id(index + 1), "nobody"],
                0.06,
            ),
            *(
                pick(["Active"], ["Inactive", "active"], 0.3),
                pick([*dates, *edge_dates]),
            ),
        )

    orders = [make_feed_order() for _ in range(600)]
    orders += rng.choices(orders, k=100)
    return {
        "landing_customers": make_landing_rows(250, make_landing_customer),
        "landing_products": make_landing_rows(120, make_landing_product),
        "landing_orders": make_landing_rows(600, make_landing_order),
        "landing_order_items": make_landing_rows(1200, make_landing_order_item),
        "customer_profiles": [
            make_customer_profile(row_id) for row_id in rng.sample(range(1000), 150)
        ],
        "order_feed": [
            (record_id, *row, rng.choice(timestamps))
            for record_id, row in zip(
                rng.sample(range(5000), len(orders)), orders, strict=True
            )
        ],
        "product_catalog": [
            (format_product_id(i), pick(NAMES), pick(["Books"], [""]), pick_amount())
            for i in range(22)
        ],
        "basket_orders": [make_basket_order(i) for i in range(200)],
        "categories": [
            (i, rng.choice(NAMES), pick([i - 1], [i, i + 1, 999], 0.08) if i else None)
            for i in range(60)
        ],
        "employees": [make_employee(i) for i in range(160)],
        "employee_sales": [
            (
                f"S{i}",
                pick_skewed_key(170, format_employee_id),
                pick(dates[:1] * 4 + dates),
                pick([5, 70], [-3, 0, 2**40], 0.4),
                "Pen",
            )
            for i in range(250)
        ],
        "employee_file_lines": rng.sample(
            _build_file_line_rows(), len(_build_file_line_rows())
        ),
    }


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables to the folder. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            Path(table_path(str(folder), name)), rows_by_table.get(name, []), schema
        )
    return str(folder)
