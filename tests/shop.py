"""A small fake order system that tests can modify and take snapshot extracts from."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tallyhouse.sources.tables import SCHEMAS, local_table
from tallyhouse.warehouse.model import Extracts

DEFAULT_CREATED_AT = datetime(2020, 1, 1)
JANUARY = datetime(2025, 1, 31)
FEBRUARY = datetime(2025, 2, 28)
MARCH = datetime(2025, 3, 31)


class Shop:
    """In-memory source tables, each a dict mapping the primary key to the remaining column values."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.customers = {
            1: ("Ines", "Okafor", " Ines@Example.org ", DEFAULT_CREATED_AT),
            2: (None, "Tanaka", "tanaka@example.org", DEFAULT_CREATED_AT),
            3: ("Noor", "Haddad", None, DEFAULT_CREATED_AT),
        }
        self.products = {
            10: ("Kettle", " APPLIANCE", Decimal(30), DEFAULT_CREATED_AT),
            11: ("Scarf", "clothing", Decimal(12), DEFAULT_CREATED_AT),
            12: ("Kite", "toys", Decimal(8), DEFAULT_CREATED_AT),
        }
        self.orders = {
            100: (1, datetime(2025, 1, 5, 9), "DONE"),
            101: (2, datetime(2025, 1, 6, 23, 59), "cancel"),
            102: (3, datetime(2025, 1, 7), "pend"),
            103: (1, datetime(2025, 1, 8), "mislaid"),
        }
        self.order_items = {
            1000: (100, 10, 2, Decimal("29.50")),
            1001: (101, 11, 1, Decimal(12)),
            1002: (100, 12, 1, Decimal(8)),
            1003: (102, 10, 1, Decimal(30)),
            1004: (103, 10, 1, Decimal(30)),
            1005: (100, 11, 0, Decimal(0)),
        }

    def extract(self, extract_ts: datetime) -> Extracts:
        def extract_table(table_name: str):
            rows = [
                (row_id, *values, extract_ts)
                for row_id, values in getattr(self, table_name).items()
            ]
            return local_table(
                self._spark, rows, SCHEMAS[f"src_{table_name}"]
            ).coalesce(1)

        return Extracts(*map(extract_table, Extracts._fields))
