"""Fault injection helpers that simulate a job crashing at a given step."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from sendscope.sources import partitioned
from sendscope.sources.catalog import Namespace


class InjectedFailure(Exception):
    """Raised by tests to simulate a crash."""


def inject_upsert_failure(table: str, successful_writes: int) -> AbstractContextManager:
    """Allow ``successful_writes`` writes to ``table``, then fail after a partial write."""
    original_overwrite = partitioned.overwrite_partitions
    write_counter = count()

    def failing_overwrite(df, folder, column):
        if folder.endswith(table) and next(write_counter) == successful_writes:
            original_overwrite(df.limit(1), folder, column)
            raise InjectedFailure
        original_overwrite(df, folder, column)

    return patch.object(partitioned, "overwrite_partitions", failing_overwrite)


def inject_swap_failure(
    table: str, sql_keyword: str = "ALTER"
) -> AbstractContextManager:
    """Fail a swap into ``table`` just before the statement that starts with ``sql_keyword``."""
    original_sql = Namespace._sql

    def failing_sql(self, statement, **parameters):
        if statement.startswith(sql_keyword) and parameters["table"] == self.qualified(
            table
        ):
            raise InjectedFailure
        return original_sql(self, statement, **parameters)

    return patch.object(Namespace, "_sql", failing_sql)
