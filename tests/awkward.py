"""Synthetic edge-case input tables that still satisfy their key and not-null constraints.

Values are sampled from short lists to produce duplicates, reverted changes and boundary cases for the rules. Keys are
skewed: one transaction ID, account, customer, order and product each cover about a third of their table.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.sources.landing import EXPECTED_HEADER, HEADER_FIELDS

BATCH_DATES = [date(2026, 2, 28), date(2026, 5, 1), date(2026, 8, 31), date(2026, 9, 1)]
EXTRACT_TIMES = [
    datetime(2025, 1, 1, 2),
    datetime(2025, 6, 1, 2),
    datetime(2026, 1, 1, 2),
    datetime(2026, 6, 1, 2),
]

EDGE_CASE_IDS = [None, "", " ", " T1 ", "T1", "t1", "T1\t", "Ž1", "😀", "～"]
EDGE_CASE_ACCOUNTS = [None, "", "  ", " AC1 ", "ac1", "AC1\t", "NOBODY"]
EDGE_CASE_CURRENCIES = [None, "", " usd ", "eur", "$", "XAU", "USD "]
EDGE_CASE_TYPES = [
    None,
    "",
    " Deposit ",
    "deposit",
    "Withdrawal\t",
    "Transfer",
    "Withdrawal  ",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "soon",
        "2026-02-30",
        "2026-13-01",
        "20260220",
        "20/02/2026",
        "2026-02-",
        "2026-02 10:00",
    ),
    *(
        "2026",
        "2026-2",
        "2026-2-3",
        " 2026-02-03\t",
        "2026-02-03T10:00:00",
        "2026-02-03 x",
        "2026-02-03x",
    ),
    *("2024-02-29", "1582-10-10", "0001-01-01", "9999-12-31"),
]
EDGE_CASE_AMOUNTS = [
    *(None, "", " ", "NaN", "Infinity", "1,5", "$5", "1e", ".", "--1", "0x10", "1d"),
    *(
        "0",
        "0.00",
        "-0.004",
        "-0.005",
        "-12.50",
        "+5",
        ".5",
        "5.",
        "1e2",
        "1E-2",
        " 7.00 ",
        "7.00\n",
        "100.005",
    ),
    *(
        "007",
        "0.01",
        "9999999999999999.99",
        "9999999999999999.995",
        "10000000000000000",
    ),
]

NAMES = ["Ada", "ada", "Ada ", " Ada", "Éva", "ÉVA", "Eva", "", "x" * 101]
EMAILS = [
    None,
    "",
    " ",
    "no-at-sign",
    "nobody@unknown.invalid",
    " A@Example.org",
    "a@example.org",
]
CATEGORIES = [
    "tech",
    " TECH ",
    "Clothing",
    "appliance",
    "appliance",
    "toys",
    "",
    "tech\t",
]
STATUSES = ["done", " DONE ", "done", "pend", "Pending", "cancel", "lost", ""]
PRICES = [
    Decimal(text)
    for text in ("0.01", "9.99", "250.00", "250.00", "99999.99", "0.00", "-1.00")
]
CREATION_TIMES = [datetime(2020, 1, 1)] * 5 + [
    datetime(2019, 1, 1),
    datetime(2024, 6, 1),
    EXTRACT_TIMES[1],
    datetime(2026, 3, 1),
]
ORDER_TIMES = [
    *EXTRACT_TIMES,
    *(
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 6, 1),
        datetime(2025, 3, 30, 2, 30),
    ),
    *(
        datetime(2025, 9, 9),
        datetime(2026, 12, 31, 23, 59, 59, 999999),
        datetime(2027, 1, 1),
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "transaction_files": _files(),
        "raw_transactions": [generator.transaction() for _ in range(2500)],
        "ledger_transactions": [generator.posting() for _ in range(300)],
        "accounts": [generator.holding() for _ in range(25)],
        "currencies": [
            ("USD", True, Decimal(1)),
            ("EUR", True, Decimal("1.085")),
            ("XAU", False, Decimal(2400)),
        ],
        # Some tables are missing from some extracts, and some foreign keys are orphaned.
        "src_customers": generator.extracts(EXTRACT_TIMES, 30, generator.customer),
        "src_products": generator.extracts(
            EXTRACT_TIMES[:1] + EXTRACT_TIMES[2:], 20, generator.product
        ),
        "src_orders": generator.extracts(EXTRACT_TIMES, 90, generator.order),
        "src_order_items": generator.extracts(
            EXTRACT_TIMES[:2] + EXTRACT_TIMES[3:], 500, generator.order_item
        ),
        "legacy_dim_customer": [
            (
                3 * key,
                generator.skewed(40),
                *generator.customer(),
                *generator.interval(),
            )
            for key in range(210)
        ],
        "legacy_dim_product": [
            (5 * key, key, *generator.product()) for key in range(1, 9)
        ],
    }


class _RandomDataGenerator(Random):
    def skewed(self, max_value: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(1, max_value)

    def mostly(self, typical_value, edge_cases: Sequence):
        return self.choice(edge_cases) if self.random() < 0.12 else typical_value

    def transaction(self) -> tuple:
        batch_date = self.choice(BATCH_DATES)
        return (
            self.mostly(f"T{self.skewed(2500)}", EDGE_CASE_IDS),
            self.mostly(f"AC{self.skewed(12)}", EDGE_CASE_ACCOUNTS),
            self.mostly(
                str(
                    batch_date
                    - timedelta(self.choice([-1, 0, 0, 1, 2, 30, 31, 62, 200]))
                ),
                EDGE_CASE_DATES,
            ),
            self.mostly(
                self.choice(["5", "5.0", "5.00", "7.25", "12.50", "900.10"]),
                EDGE_CASE_AMOUNTS,
            ),
            self.mostly("USD", EDGE_CASE_CURRENCIES),
            self.mostly(self.choice(["Deposit", "Withdrawal"]), EDGE_CASE_TYPES),
            self.choice(["a.csv", "A.csv", "b.csv"]),
            datetime(2026, 9, 30 - batch_date.day % 7, self.randrange(24)),
            batch_date,
        )

    def posting(self) -> tuple:
        amount = self.choice(
            [
                None,
                Decimal(0),
                Decimal(300),
                Decimal("300.01"),
                Decimal("-0.01"),
                Decimal(-(10**15)),
            ]
        )
        return (
            f"LG{self.skewed(60):012d}",
            self.mostly(f"AC{self.skewed(70)}", EDGE_CASE_ACCOUNTS[1:]),
            amount,
        )

    def holding(self) -> tuple:
        account_type = self.choice(["Checking", "Savings", "savings", ""])
        return (
            self.mostly(f"AC{self.skewed(16)}", EDGE_CASE_ACCOUNTS[1:]),
            self.skewed(45),
            account_type,
        )

    def customer(self) -> tuple:
        email = (
            self.choice(EMAILS)
            if self.random() < 0.4
            else f"{self.randint(1, 40)}@example.org"
        )
        return (
            self.choice([None, *NAMES]),
            self.choice(NAMES),
            email,
            self.choice(CREATION_TIMES),
        )

    def product(self) -> tuple:
        name = self.choice(
            ["Red Kettle 2", "red kettle 2", "Wool Coat", "Fast Phone 9", "", "42"]
        )
        return (
            name,
            self.choice(CATEGORIES),
            self.choice(PRICES),
            self.choice(CREATION_TIMES),
        )

    def order(self) -> tuple:
        return self.skewed(32), self.choice(ORDER_TIMES), self.choice(STATUSES)

    def order_item(self) -> tuple:
        return (
            self.skewed(95),
            self.skewed(22),
            self.choice([1, 1, 2, 3, 1000, 0, -1]),
            self.choice(PRICES),
        )

    def interval(self) -> tuple:
        return (
            self.choice(ORDER_TIMES),
            self.choice([None, None, *ORDER_TIMES]),
            self.random() < 0.3,
        )

    def extracts(
        self,
        extract_times: Sequence[datetime],
        num_ids: int,
        generate_values: Callable[[], tuple],
    ) -> list[tuple]:
        """Generate rows for each extract, randomly omitting IDs and changing column values between extracts."""
        rows = []
        for row_id in range(1, num_ids + 1):
            values = generate_values()
            for extract_ts in extract_times:
                values = [
                    new if self.random() < 0.25 else old
                    for old, new in zip(values, generate_values())
                ]
                if self.random() < 0.85:
                    rows.append((row_id, *values, extract_ts))
        return rows


def _files() -> list[tuple]:
    valid_fields = "AC1,2026-09-01,5.00,USD,Deposit"
    quoted_header = ",".join(f'"{name}"' for name in HEADER_FIELDS)
    edge_case_lines = [
        f"F1,{valid_fields}",
        "",
        f"F1,{valid_fields}",
        '"F2","AC,1","2026-09-01","1,000.00","",Withdrawal',
        EXPECTED_HEADER,
        "F3,AC1",
        ",,,,,",
        f"F4,{valid_fields},one,too many",
        " F5 , AC1 , 2026-09-01 , 5.00 , usd , Deposit ",
        f"#F6,{valid_fields}",
        "F7,NULL,null,\\N,€,Dépôt",
    ]
    edge_case_names = [
        "a b.csv",
        "100%.csv",
        "a+b.csv",
        "[x]*.csv",
        "_x/.y.csv",
        "k=v/é.csv",
        "a:b.csv",
        "dir.csv/in.csv",
    ]
    edge_case_names += [f"{'выписка ' * 15}.csv", "../outside.csv"]
    batches = {
        date(2026, 9, 2): {
            "lf.csv": "\n".join([EXPECTED_HEADER, *edge_case_lines]) + "\n",
            "deep/er/crlf.csv": f"\ufeff{quoted_header}\r\nF8,{valid_fields}\r\n\r\nF9,{valid_fields}",
            "cr.csv": f"{EXPECTED_HEADER}\rF9,{valid_fields}\rF10,{valid_fields}\r",
            "bare.csv": EXPECTED_HEADER,
            "ignored.CSV": "not a header",
            "ignored.csv.tmp": "",
        },
        date(2026, 9, 3): {
            name: f"{EXPECTED_HEADER}\n{name},{valid_fields}\n"
            for name in edge_case_names
        },
        date(2026, 9, 4): {
            "sound.csv": f"{EXPECTED_HEADER}\nF1,{valid_fields}\n",
            "empty.csv": "",
        },
        date(2026, 9, 5): {
            "lower.csv": f"{EXPECTED_HEADER.lower()}\nF1,{valid_fields}\n",
            "late.csv": f"\n{EXPECTED_HEADER}\nF2,{valid_fields}\n",
            "one field.csv": f'"{EXPECTED_HEADER}"\nF3,{valid_fields}\n',
            "longer.csv": f"{EXPECTED_HEADER},\n",
            "mark only.csv": "\ufeff",
        },
        date(2026, 9, 6): {"notes.txt": "nothing today"},
        date(2026, 9, 7): {"bare.csv": f"{EXPECTED_HEADER}\n"},
    }
    return [
        (f"{batch_date:%d}/{name}", batch_date, content)
        for batch_date, files in batches.items()
        for name, content in files.items()
    ]
