"""Documents read from their addresses, one task for each address."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

TIMEOUT = 60


@dataclass
class Address(InputPartition):
    entity: str
    url: str


class AddressReader(DataSourceReader):
    def __init__(self, addresses: dict[str, str], timeout: float):
        self.addresses, self.timeout = addresses, timeout

    def partitions(self) -> list[Address]:
        return [Address(entity, url) for entity, url in self.addresses.items()]

    def read(self, partition: Address) -> Iterator[tuple]:
        """The document, or why there is none: an error is a row, so that no task is retried and reads again."""
        try:
            with urlopen(partition.url, timeout=self.timeout) as answer:
                yield partition.entity, partition.url, answer.read().decode(), None
        except (OSError, ValueError) as error:
            yield partition.entity, partition.url, None, f"{type(error).__name__}: {error}"


class AddressSource(DataSource):
    """``spark.read.format("addresses")`` with the option ``addresses``: a JSON object of names and URLs."""

    @classmethod
    def name(cls) -> str:
        return "addresses"

    def schema(self) -> str:
        return "entity string, address string, body string, error string"

    def reader(self, schema) -> DataSourceReader:
        return AddressReader(json.loads(self.options["addresses"]), float(self.options.get("timeout", TIMEOUT)))


def read_addresses(spark: SparkSession, addresses: dict[str, str], timeout: float = TIMEOUT,
                   source: type[DataSource] = AddressSource) -> DataFrame:
    """(entity, address, body, error) for each address; every action on the result reads the addresses again.

    Takes the addresses that ``urllib`` opens: ``https``, ``http``, ``ftp`` and
    ``file``.  A body must be UTF-8 text and, as one value of a row, under 2 GB.
    """
    spark.dataSource.register(source)
    return (spark.read.format(source.name()).option("addresses", json.dumps(addresses))
            .option("timeout", str(timeout)).load())
