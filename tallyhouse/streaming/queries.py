"""Queries that run each streaming job from scratch over all available input in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.archive import restore_deliveries
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.streaming import files, orders, transactions
from tallyhouse.streaming.sinks import StreamJob
