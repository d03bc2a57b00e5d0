"""Generate a small edge-case dataset with frequent ties, nulls, boundary values and malformed strings.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from salesmart.schemas import LINE_COLUMNS, SOURCE_COLUMNS, SOURCE_NAME_BY_COLUMN

EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "\t",
    "NULL",
    "null",
    " a ",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_STRINGS += ["#hash", "é", "e\u0301", "～", "😀" * 11, "x" * 120]
NAMES = [
    "Ann Lee",
    "ann  lee ",
    "Anne Lee",
    "Ann Le",
    "Ann Lée",
    "Ann L😀e",
    "Nan Lee",
    "B",
    "C",
    "Bo",
    "y" * 300,
]
NAMES += ["y" * 150 + "z" + "y" * 150, "y" * 150 + "zz" + "y" * 148]
INTEGER_STRINGS = [
    "3",
    " 4 ",
    "+5",
    "-2",
    "007",
    "3.7",
    "-0.5",
    "6.00",
    "1e2",
    str(2**31),
    str(2**63),
    "\t3",
    "3\n",
]
NUMERIC_STRINGS = [
    "0",
    "0.2",
    "0.4",
    ".5",
    "7.",
    "-12.345",
    " 2.675 ",
    "1.2E+02",
    "-3e-2",
]
NUMERIC_STRINGS += ["999.994", "999.995", "99999999.995"]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "n/a",
    "1,200.5",
    "10%",
    "1f",
    "0x10",
    "٣",
    "5\n",
    ".",
]
EDGE_CASE_DATE_STRINGS = [
    None,
    "",
    "NULL",
    "31-2-2024",
    "29-02-2024",
    "1-1-24",
    "001-1-2024",
    " 1-1-2024",
    "1-1-2024\n",
    "5/6/2024",
]
EDGE_CASE_DATE_STRINGS += [
    "5-6-2024",
    "2024-06-05",
    "2024-6-5",
    "13-13-2024",
    "1-1-12024",
    "10-10-1582",
]
SAMPLE_DATES = [
    date(2023, 1, 31) + timedelta(days)
    for days in (0, 1, 29, 30, 59, 200, 334, 335, 365, 366, 400, 520, 690)
]
AMOUNTS = [None, 0.0, -4.5, 0.00005, 1.00015, 10.0, 10.0, 99.99, 2500.25]

# Daylight saving time starts in New York on this day: clocks skip from 02:00 to 03:00.
DST_START = datetime(2024, 3, 10)
SYMBOLS = ["AAA", "BBB", "aaa", " AAA", ""]


def tables(seed):
    generator = _EdgeCaseDataGenerator(seed)
    return {
        "staged_lines": generator.staged_lines(),
        "order_export": generator.with_repeats(
            [generator.text_line() for _ in range(250)]
        ),
        "order_messages": generator.messages(),
        "landed_lines": generator.landed_lines(),
        "csv_lines": generator.csv_lines(),
        **generator.warehouse(),
        "symbol_list": [
            (symbol, generator.text(["Acme"]), generator.text(["Retail"]))
            for symbol in generator.listed_symbols()
        ],
        "api_responses": generator.responses(),
        "staged_bars": generator.bars(),
    }


class _EdgeCaseDataGenerator(random.Random):
    def text(self, typical_values, edge_cases=EDGE_CASE_STRINGS, odd_share=0.2):
        return self.choice(edge_cases if self.random() < odd_share else typical_values)

    def member(self, prefix, count):
        """Return a random id from a skewed distribution, where the first id accounts for about a third of rows."""
        return self.text(
            [f"{prefix}0"] * (count // 2) + [f"{prefix}{n}" for n in range(count)],
            odd_share=0.1,
        )

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def attributes(self):
        line = {
            name: self.text([f"{name} 1", f"{name} 2"], odd_share=0.1)
            for name in LINE_COLUMNS
        }
        customer_id = self.member("C", 40)
        product_id = self.member("P", 14)
        return line | {
            "order_id": self.member("O", 24),
            "customer_id": customer_id,
            "customer_name": self.text(
                [random.Random(str(customer_id)).choice(NAMES)], odd_share=0.05
            ),
            "product_id": product_id,
            "product_name": self.text(
                [f"Item {product_id}", f" item  {product_id}"], odd_share=0.03
            ),
            "postal_code": self.text(
                ["05408", "5408", " 5408.0 ", "AB1 2C"], INTEGER_STRINGS
            ),
        }

    def text_line(self):
        line = self.attributes()
        for name in ("sales", "discount", "profit", "shipping_cost"):
            line[name] = self.text(NUMERIC_STRINGS, INVALID_NUMERIC_STRINGS, 0.12)
        return line | {
            "row_id": self.text(
                [str(20_000_000 + n) for n in range(60)],
                INTEGER_STRINGS + INVALID_NUMERIC_STRINGS,
            ),
            "quantity": self.text(INTEGER_STRINGS, INVALID_NUMERIC_STRINGS, 0.1),
            "order_date": self.text(
                [
                    f"{day.day}-{day.month}-{day.year}"
                    for day in SAMPLE_DATES[:5] + SAMPLE_DATES[-2:]
                ],
                EDGE_CASE_DATE_STRINGS,
            ),
            "ship_date": self.text(
                [f"{day:%d/%m/%Y}" for day in SAMPLE_DATES], EDGE_CASE_DATE_STRINGS
            ),
        }

    def typed_line(self):
        return self.attributes() | {
            "row_id": self.text(range(-3, 200), [None, 2**40], 0.1),
            "order_date": self.text(SAMPLE_DATES, [None], 0.1),
            "ship_date": self.text(SAMPLE_DATES, [None], 0.1),
            "quantity": self.choice([None, -2, 0, 1, 3, 2**31 - 1]),
            "discount": self.choice([None, 0.0, 0.2, 1.0]),
            **{
                name: self.choice(AMOUNTS)
                for name in ("sales", "profit", "shipping_cost")
            },
        }

    def staged_lines(self):
        arrival_times = [
            datetime(2024, 12, 1) + timedelta(microseconds=step) for step in (-1, 0)
        ]
        arrival_times += [datetime(2023, 5, 1), DST_START.replace(hour=2, minute=30)]
        lines = self.with_repeats([self.typed_line() for _ in range(400)])
        return [line | {"landed_at": self.choice(arrival_times)} for line in lines]

    def document(self, line):
        """Serialise the line as JSON, occasionally with missing, misspelt or wrongly typed fields."""
        fields = {
            SOURCE_NAME_BY_COLUMN[name]: value
            for name, value in line.items()
            if self.random() > 0.02
        }
        if self.random() < 0.3:
            overrides = [
                {"Row ID": 20_000_007},
                {"Row ID": 20_000_008.5},
                {"Sales": 12},
                {"Sales": "3.5"},
            ]
            overrides += [
                {"Quantity": 3.0},
                {"Quantity": 2**31},
                {"Postal Code": 5408},
                {"Region": True},
            ]
            overrides += [
                {"sales": 1.5, "Order ID ": "x"},
                {"Notes": {"Order ID": "inner"}, "Tags": [1]},
                {"": None},
            ]
            fields |= self.choice(overrides)
        return self.damaged(
            json.dumps(fields, default=str, ensure_ascii=self.random() < 0.5)
        )

    def damaged(self, text):
        variants = [
            text[:-1],
            text[:40],
            text + "}",
            text + text,
            f"[{text}]",
            f" {text} ",
        ]
        return self.text([text], [*variants, "{}", "", " \t", "null", '"x"'], 0.15)

    def messages(self):
        rows = []
        for partition, count in ((0, 160), (1, 80), (7, 1)):
            offset = 65_500 * partition
            for _ in range(count):
                offset += self.text([1], [2, 50, 70_000], 0.1)
                minutes = self.choice(
                    [
                        -40,
                        -10,
                        20,
                        30,
                        50,
                        80,
                        110,
                        140,
                        150,
                        185,
                        1400,
                        1430,
                        1460,
                        4000,
                    ]
                )
                sent_at = DST_START + timedelta(
                    minutes=minutes, microseconds=self.choice([0, 0, 0, 1])
                )
                payload = self.text(
                    [self.document(self.text_line()).encode()],
                    [None, b'{"Market": "\xff"}'],
                    0.03,
                )
                rows.append((partition, offset, sent_at, payload))
        return rows

    def landed_lines(self):
        lines = [
            self.typed_line()
            | {"ship_date": self.text(SAMPLE_DATES, EDGE_CASE_DATE_STRINGS)}
            for _ in range(150)
        ]
        return [
            (index % 4, index + 1, self.document(line), index % 4 > 0)
            for index, line in enumerate(lines)
        ]

    def csv_lines(self):
        def to_csv(fields):
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(fields)
            return buffer.getvalue().removesuffix("\r\n")

        def to_fuzzed_csv(fields):
            return self.text(
                [to_csv(fields)],
                [to_csv(fields[:-1]), to_csv([*fields, "more"]), "", " ", ","],
            )

        orders = [to_fuzzed_csv(list(self.text_line().values())) for _ in range(80)]
        lecturers = [
            to_fuzzed_csv([self.text(["L1", "L2"]), self.text(NAMES)])
            for _ in range(60)
        ]
        files = [
            ("orders", ["\ufeff" + to_csv(SOURCE_COLUMNS), *orders]),
            ("lecturers", ['\ufeff"lecturer_id",lecturer_name', *lecturers]),
            (
                "lecturers",
                [
                    'a,b,c,d,,"f,g",h',
                    "007,2147483648,9223372036854775808,NaN,,1, 1",
                    "-1,1,1,1e3,,x,1",
                ],
            ),
            ("lecturers", ["", "L9,No Header"]),
        ]
        return [
            (file_id, line_no, text, dataset)
            for file_id, (dataset, lines) in enumerate(files)
            for line_no, text in enumerate(lines, start=1)
        ]

    def warehouse(self):
        dates = [(day, "Order") for day in [None, *SAMPLE_DATES[:6], date(2019, 1, 1)]]
        dates += [
            (SAMPLE_DATES[0], "Ship"),
            (SAMPLE_DATES[1], "ship"),
            (SAMPLE_DATES[2], ""),
            (SAMPLE_DATES[3], None),
        ]
        date_ids = [
            2**63 - 1,
            -5,
            1,
            2,
            202301311,
            *range(10**9, 10**9 + len(dates) - 5),
        ]
        location_ids = [2**62, -9, *range(10, 130, 2)]
        facts = [
            self.typed_line()
            | {
                "fact_id": 3 * n - 100,
                "date_id": self.text(date_ids, [None, 77]),
                "order_id": self.member("O", 60),
            }
            | {"location_id": self.text(location_ids, [None, 1, 3, 2**62 + 1])}
            for n in range(300)
        ]
        orders = [
            self.attributes() | {"order_id": self.member("O", 70)} for _ in range(150)
        ]
        locations = [
            self.attributes() | {"postal_code": self.choice([None, 5408])}
            for _ in range(40)
        ]
        customer_ids = ["NULL", "", " a ", *(f"C{n}" for n in range(0, 50, 2))]
        product_ids = ["NULL", "", " a ", *(f"P{n}" for n in range(0, 20, 2))]
        return {
            "dw_dates": [
                (
                    date_id,
                    day,
                    day and day.year,
                    day and day.month,
                    day and day.day,
                    role,
                )
                for date_id, (day, role) in zip(date_ids, dates)
            ],
            "dw_customers": [
                self.attributes() | {"customer_id": key} for key in customer_ids
            ],
            "dw_products": [
                self.attributes() | {"product_id": key} for key in product_ids
            ],
            "dw_locations": [
                self.choice(locations) | {"location_id": key} for key in location_ids
            ],
            "dw_orders": self.with_repeats(orders),
            "dw_facts": facts,
        }

    def listed_symbols(self):
        return [
            *SYMBOLS[:2],
            *SYMBOLS[3:],
            "AAA",
            None,
            "NEVER ASKED ABOUT",
            *(f"S{n}" for n in range(12)),
        ]

    def bar_times(self):
        times = [
            DST_START + timedelta(minutes=5 * step)
            for step in (*range(-3, 40), *range(110, 196))
        ]
        times += [DST_START + timedelta(days=days, hours=10) for days in (1, 2, 5)]
        return times + [
            times[50] + timedelta(microseconds=1),
            times[60] + timedelta(minutes=2),
        ]

    def fetch_time(self):
        return DST_START + timedelta(days=self.choice([6, 9, 12]))

    def bars(self):
        def price():
            return self.text(
                [round(self.uniform(9, 11), 2)],
                [None, 0.0, -1.0, 5.0, 10.0, 20.0, 100.0],
                0.08,
            )

        versions = {
            (symbol, time, self.fetch_time()): (
                price(),
                price(),
                price(),
                price(),
                self.text([7, 90], [None, 0, -1]),
            )
            for symbol in SYMBOLS
            for time in self.bar_times()
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 2]))
        }
        versions |= {
            ("FLAT", time, DST_START): (1.1, 1.1, 1.1, 1.1, 0)
            for time in self.bar_times()
        }
        return self.with_repeats(
            [
                (symbol, time, *bar, fetched_at)
                for (symbol, time, fetched_at), bar in versions.items()
            ]
        )

    def responses(self):
        raw_numbers = [
            "12",
            "-7",
            15,
            "None",
            "-",
            "",
            None,
            "2.5",
            "9223372036854775808",
        ]

        def make_intraday_body():
            timestamps = [
                f"{time:%Y-%m-%d %H:%M:%S}"
                for time in self.sample(self.bar_times(), 12)
            ]
            timestamps += [
                "2024-03-20 09:30:00",
                "2024-02-30 09:30:00",
                "2024-03-20 9:35:00",
                "2024-03-20T09:40:00",
                "",
            ]
            price_fields = ("open", "high", "low", "close")
            entries = {
                timestamp: {
                    name: self.text(NUMERIC_STRINGS, INVALID_NUMERIC_STRINGS)
                    for name in price_fields
                }
                | {"volume": self.choice(raw_numbers)}
                for timestamp in timestamps
            }
            entries[timestamps[3]] = self.choice([None, "halted", [], {}])
            return {
                "Meta": {},
                "Time Series (5min)": self.text([entries], [None, [], "none", {}]),
            }

        def make_overview_body():
            quarters = [
                {
                    "PeriodEnd": self.text(["2024-03-31"], EDGE_CASE_DATE_STRINGS),
                    "Revenue": revenue,
                    "NetIncome": income,
                }
                for revenue, income in (
                    self.choices(raw_numbers, k=2) for _ in range(3)
                )
            ]
            quarters[1] = self.choice([quarters[0], None, 5, {}])
            return {
                key: self.text(["Acme", "Zenith"], odd_share=0.5)
                for key in ("Name", "Sector", "Description")
            } | {
                "Symbol": self.text(["X"], [None, ""]),
                "MarketCap": self.choice(raw_numbers),
                "Quarters": self.text(
                    [quarters], [None, [], {"PeriodEnd": "2024-03-31"}, "none"]
                ),
            }

        requests = [
            ("intraday", self.choice(SYMBOLS), make_intraday_body()) for _ in range(25)
        ]
        company_symbols = [*SYMBOLS, *(f"S{n}" for n in range(14))]
        requests += [
            ("overview", self.choice(company_symbols), make_overview_body())
            for _ in range(70)
        ]
        return [
            (
                n,
                endpoint,
                symbol,
                self.fetch_time(),
                self.text([200], [None, 429]),
                self.damaged(json.dumps(body)),
            )
            for n, (endpoint, symbol, body) in enumerate(requests)
        ] + [(-1, "overview", "S1", self.fetch_time(), 200, None)]
