"""Synthetic edge-case data for the source tables."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS

WINERY_HEADER = "id,winery,variety,province,country,points,price"
SALES_HEADER = "time_stamp,product_name,units_sold,retail_price"

# Daylight saving time skips 02:00-03:00 on this date in the test session's time zone.
DST_GAP_START = datetime(2024, 3, 10, 2)

WINERY_FILES = {
    "shard_1.csv": [
        "\ufeffCalifornia,is,no,header",
        '1,"Alto, Bajo",Syrah,California,US,90,12.34565',
        "2,Alto,Syrah,Maule,Chile,90,",
        "3,Alto,Syrah,Maule,Chile,90",
        "4,,,,,\t+90 ,.5,extra",
        '5,"Say ""hi""",a"b,N\\S,NULL,85,1.2E+01',
        '6,"open quote,Syrah,Maule,Chile,90,7',
        '7,a\rb, padded ,Maule,Chile,90,"7.',
        "",
        "9223372036854775808,Alto,Syrah,Maule,Chile,90,7",
        "8,Alto,Syrah,California California,US,90.0,7\r",
        "9,Alto,Syrah,Maule,Chile,90,1e999",
        "10,Alto,Syrah,Maule,Chile,٩٠,7",
    ],
    "blank first line.csv": [
        "",
        "11,Alto,Syrah,Maule,Chile,88,-0.00005",
        WINERY_HEADER,
    ],
    "header only.csv": ["\ufeff" + WINERY_HEADER],
}

SALES_LINES = [
    "2024-03-10 02:00:00.5,Mug,2,4.5",
    "2024-03-10 02:00:00.1,Mug,1,5.5",
    '2024-3-10 2:30:0.123456,"Pen, red",-3,0.1',
    "2024-03-10 02:30:00.1,,1,1e-12",
    "2024-03-10 02:30:00,Mug,2,4.5",
    "2024-03-10 02:30:00,,2,4.5",
    "2024-03-10 02:30:00,Mug,2.5,4.5",
    "2024-02-30 02:30:00,Mug,2,4.5",
    "0000-01-01 00:00:00.0,Mug,2,4.5",
    "2024-03-10 02:30:00.1234567,Mug,2,4.5",
    "1969-12-31 23:59:59.9,Mug,2,3",
    "2024-03-10 02:30:00.1",
    "",
    "",
]
SALES_FILES = {
    "b 100%+é.csv": [SALES_HEADER, *SALES_LINES],
    "a=1:[2].csv": ["other header", *reversed(SALES_LINES)],
    "_short.csv": [SALES_HEADER, *SALES_LINES[:-1]],
    "empty 1.csv": [SALES_HEADER],
    "empty 2.csv": [SALES_HEADER],
}

PLAIN_LINES = [
    *[
        "t,Tenths,1,0.1",
        "t,Tenths,1,0.2",
        "t,At once,1,0.3",
        "t,Zero,1,5",
        "t,Zero,-1,5",
    ],
    *[
        "t,Café,2,4",
        "t,Cafe\u0301,2,4",
        "t,Cafe,2,4",
        "t,茶,1,1",
        "t,,1,2",
        "t,Straße ﬁn²,.5,3.",
    ],
    *[
        "t,Huge,1e200,3",
        "t,Tiny,1e-20,1",
        "t,Wide,1,2,3",
        't,"Q,1,2',
        "t,Bad,7d,1",
        "t,Bad,nan,1",
        "t,Short,1",
        "",
        "",
    ],
]

TILL_LINES = [
    "1\t2024-03-10 02:00:00.999999\tMug\t90",
    "1\t2024-03-10 02:00:00.999999\tMug\t90",
    "1\t2024-03-10 01:54:59.000000\tMug\textra\t90",
    "1\t2024-03-10 01:55:00.000000\tMug\t 90 ",
    "1\t2024-03-10 02:00:01.000000\tMug\t90",
    "1\t1969-12-31 23:59:58.000000\tMug\t4",
    "2\t2024-03-09 23:58:00.000000\tPen\t99",
    "3\t2024-02-30 02:00:00.000000 2024-03-10 02:00:00.000000\tCap\t-1",
    "3\t0000-01-01 00:00:00.000000\tBonnet\t89",
    "4\tx\t0",
    "\tat 2024-03-10 03:00:00.0000001\t\t100",
    "5\tx\tTrailing\t95\t",
    "\ufeff6\t95",
    "",
]
OFFER_LINES = [
    "1\tSpring\t10",
    "1\tSpring\t10",
    "1\tSale\t25",
    "02\tSale\t250",
    "7\t\t15%",
    "",
    "\tBlank\t0",
    "8",
]

MUG_PAYLOAD = '{"product_name": "Mug", "units_sold": 90}'
RETURN_PAYLOAD = '{"product_name": "Mug", "units_sold": -5}'
INVALID_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[[]]",
        f"{MUG_PAYLOAD} x",
        f"{MUG_PAYLOAD},{MUG_PAYLOAD}",
        f"[{MUG_PAYLOAD},]",
        f"{MUG_PAYLOAD}]",
        "1,2]",
    ],
    "{'product_name': 'Mug', 'units_sold': 1}",
    '{"product_name": 7, "units_sold": 1}',
    '{"product_name": "Mug", "units_sold": "1"}',
    '{"product_name": "Mug", "units_sold": 1.0}',
    '{"product_name": "Mug", "units_sold": 1e2}',
    '{"product_name": "Mug", "units_sold": NaN}',
    '{"product_name": "Mug", "units_sold": 9223372036854775808}',
    '{"Product_Name": "Mug", "units_sold": 1}',
]

SOURCE_FILES = [
    (
        "one",
        "A.java",
        "package a.b;\nimport a.b.C;\nimport a.d.E;\nimport a.d.E;\n// TODO x\n\t// TODO FIXME E \n",
    ),
    (
        "one",
        "B.java",
        "package z;\r\npackage\ta.d ;\r\nimport a.b.*;\r\n  import a.b.F;\r\nimport a.b.G\r\nFIXME\r",
    ),
    (
        "two",
        "C.JAVA",
        "import static a.b.C.m;\nimport .x.Y;\nimport;\nimport ;\nimportant; note\nimport a..b.;\nTODO",
    ),
    (
        "two",
        "D.java",
        "\ufeffimport a.b.C;\npackage a.b;\nimport a.d.$E;\nimport a.d.F;\nx$E F_ éF\rimport q.R;",
    ),
    ("three", "E.java", "package c;\npackage broken\nimport a.b.C;\nTODO"),
    (None, "F.java", "package c;\nimport a.d.E;\nimport c.Own;\nTODO\nTODO"),
    ("four", "G.java", None),
    ("four", "H.java", ""),
    ("four", "I.java", "package ;\nimport a.b.C;\nTODO"),
    *[
        (
            f"fork{n}",
            "J.java",
            "package j;\n" + "".join(f"import {p}.X;\n" for p in "jklmn"),
        )
        for n in range(5)
    ],
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every source table as Parquet. Those missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def line_table(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    arrival_dates = {
        name: date(2024, 3, 11 + day) for day, name in enumerate(SALES_FILES)
    }
    return {
        "winery_csv": [
            *line_table(WINERY_FILES),
            ("first line lost.csv", 7, "12,Alto,Syrah,Maule,Chile,88,9"),
        ],
        "winery_stored": _stored_wines(),
        "winery_snapshots": _snapshots(),
        "sales_csv": [
            (*line, arrival_dates[line[0]]) for line in line_table(SALES_FILES)
        ],
        "sales_plain": line_table({"sales.csv": PLAIN_LINES}),
        "sales_tsv": line_table({"till.txt": TILL_LINES}),
        "offers_tsv": line_table({"offers.txt": OFFER_LINES}),
        "sales_messages": _deliveries(),
        "sales_archive": _archive(),
        "source_files": [
            (file_id, *file) for file_id, file in enumerate(SOURCE_FILES, -1)
        ],
        "shop_offers": _shop_offers(),
    }


def _shop_offers() -> list[tuple]:
    def make_offer(
        product_id: int, name: str, discount: int, start_day: int, end_day: int | None
    ) -> tuple:
        return (
            product_id,
            name,
            discount,
            *(day and date(2024, 3, day) for day in (start_day, end_day)),
        )

    return [
        *[make_offer(1, "Spring", 10, 1, 20)] * 2,
        *[
            make_offer(1, "spring", 10, 5, 22),
            make_offer(1, "Flash", 50, 10, 10),
            make_offer(1, "Backwards", 60, 9, 8),
        ],
        *[
            make_offer(2, "Zero", 0, 1, 2),
            make_offer(2, "Zero", 0, 3, 4),
            make_offer(2, "Zero", 0, 6, None),
            make_offer(2, "", 1, 9, None),
        ],
        (3, "Always", 5, date(1900, 1, 1), date(9999, 12, 30)),
    ]


def _stored_wines() -> list[tuple]:
    names = [
        "Château Un",
        "chateau un",
        "Chateau Uno",
        "Chateau Ono",
        "Chateau Duo",
        "茶",
        "酒",
        "",
        None,
        "a",
        "b",
    ]
    return [
        (2, "Alto", "Syrah", "Maule", "Chile", 90, Decimal(0)),
        (4, None, None, None, None, 90, Decimal("0.5")),
        (5, None, None, None, None, None, None),
        (-5, "Chateau Un", "Syrah", "Maule", None, 90, Decimal(-1)),
        *[
            (20 + n, name, "Syrah", None, "Chile", 85 + n % 3, Decimal(10 + n % 6))
            for n, name in enumerate(names)
        ],
    ]


def _snapshots() -> list[tuple]:
    run_dates = [date(2024, 1, day) for day in (1, 2, 5, 6)]
    texts = [
        "a,b",
        'say "hi"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\r",
        " padded ",
        "NULL",
        "",
        "#x",
        '""',
    ]
    base_values = ("Alto", None, "Maule", "Chile", 90, Decimal(10))
    return [
        *[(1, *base_values, run_date) for run_date in run_dates],
        *[(2, *base_values, run_date) for run_date in (run_dates[0], run_dates[2])],
        (1, None, None, "Maule", "Chile", 90, Decimal(10), run_dates[0]),
        (1, "Alto", "Syrah", None, "Chile", 90, Decimal("10.5"), run_dates[2]),
        *[
            (9 + n, text, text, None, None, 100 - n, Decimal(0), run_dates[3])
            for n, text in enumerate(texts)
        ],
    ]


def _deliveries() -> list[tuple]:
    def make_delivery(
        message_id: int,
        offset_minutes: float,
        delay_minutes: float,
        payload: str | None,
    ) -> tuple:
        published_at = DST_GAP_START + timedelta(minutes=offset_minutes)
        return (
            message_id,
            published_at,
            published_at + timedelta(minutes=delay_minutes),
            payload,
        )

    return [
        *[make_delivery(1, 0, 0, MUG_PAYLOAD)] * 2,
        make_delivery(1, 0, 1, RETURN_PAYLOAD),
        make_delivery(1, 0, 3000, MUG_PAYLOAD),
        make_delivery(2, 0, 0, RETURN_PAYLOAD),
        make_delivery(
            3,
            60,
            60,
            f'[null, {MUG_PAYLOAD}, 7, {{"product_name": "", "units_sold": -0, "x": [1]}}]',
        ),
        make_delivery(4, 30, 2900, f" \n{MUG_PAYLOAD}\t"),
        make_delivery(5, 90.001, 60.001, MUG_PAYLOAD),
        make_delivery(
            6,
            -118,
            2800,
            '{"product_name": "P\\u0065n", "units_sold": 99, "x": 1, "x": 2}',
        ),
        make_delivery(7, 5, -10, "[]"),
        make_delivery(8, 5, 0, None),
        make_delivery(8, 5, 2900, MUG_PAYLOAD),
        make_delivery(9, 3000, 0, MUG_PAYLOAD),
        *[
            make_delivery(100 + n, n, 0, payload)
            for n, payload in enumerate(INVALID_PAYLOADS)
        ],
    ]


def _archive() -> list[tuple]:
    def make_sale(
        day: int, name: str | None, units: int, price: str, delay_days: int = 1
    ) -> tuple:
        sold_at = DST_GAP_START + timedelta(days=day - 35)
        return (
            sold_at,
            name,
            units,
            Decimal(price),
            sold_at.date() + timedelta(days=delay_days),
        )

    return [
        *[
            make_sale(day, "Mug", 1 + day % 4, "2.5" if day % 10 < 7 else "3")
            for day in range(0, 33, 3)
        ]
        * 3,
        *[make_sale(35, "Mug", 1, "2.5")] * 7,
        *[
            make_sale(0, "Pen", 1, "1"),
            *[make_sale(29, "Pen", 1, "1")] * 5,
            make_sale(29, "Pen", 95, "1.5"),
            make_sale(30, "Pen", 1, "0"),
        ],
        *[
            make_sale(3, name, 1, "10")
            for name in ("Café", "Cafe\u0301", "Cafe", "茶", "")
        ],
        *[
            make_sale(3, None, 1, "1"),
            make_sale(3, None, 1, "1", delay_days=30),
            make_sale(3, "Back", -2, "5"),
            make_sale(9, "Back", 1, "5"),
        ],
    ]
