"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import closing
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import TIME
from ordermill.scratch import materialize_with_metrics
from ordermill.sources.warehouse import TableStore

logger = logging.getLogger(__name__)

ROWS_PER_BATCH = 1000
LOAD_ATTEMPTS = 3
CONNECTIONS = 8

_RENAME_TABLE_URL_PREFIXES = ("jdbc:derby:", "jdbc:db2:")


def is_jdbc_url(location: str) -> bool:
    """Return whether `location` is a JDBC URL rather than a folder path."""
    return location.startswith("jdbc:")


class Database(TableStore):
    """A JDBC table store that uses at most `connections` concurrent connections.

    `properties`, such as `user` and `password`, are passed to Spark's JDBC source. Predicate
    pushdown is disabled because a database may ignore case or trailing spaces in string comparisons.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = CONNECTIONS,
    ):
        if not url or not is_jdbc_url(url):
            raise ValueError("the database address is missing")
        if connections < 1:
            raise ValueError(f"connections must be at least 1, not {connections}")
        self.spark = spark
        self.url = url
        self.connections = connections
        self.loading = Lock()
        self._login = dict(properties or {})
        self.properties = {
            "batchsize": str(ROWS_PER_BATCH),
            "numPartitions": str(connections),
            "preferTimestampNTZ": "true",
            "pushDownPredicate": "false",
            **self._login,
        }

    def draft(self, name: str) -> StagingTable:
        return StagingTable(self, name)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._login)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def has(self, name: str) -> bool:
        """Return whether the table exists and is readable."""
        try:
            self.execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        """Read a table, range-partitioning the read on its first timestamp column if it has one."""
        df = self.scan(name)
        timestamp_col = next(
            (field.name for field in df.schema if field.dataType == TIME), None
        )
        if timestamp_col is None:
            return df
        bounds_query = f'(SELECT MIN("{timestamp_col}") AS earliest, MAX("{timestamp_col}") AS latest FROM {name}) spanned'
        earliest, latest = self.scan(bounds_query).first()
        if earliest == latest or self.connections == 1:
            return df
        stride = (latest - earliest) / self.connections
        bounds = [
            f"CAST('{earliest + stride * n}' AS TIMESTAMP)"
            for n in range(1, self.connections)
        ]
        predicates = [
            f'"{timestamp_col}" < {bounds[0]} OR "{timestamp_col}" IS NULL',
            *[
                f'"{timestamp_col}" >= {low} AND "{timestamp_col}" < {high}'
                for low, high in zip(bounds, bounds[1:])
            ],
            f'"{timestamp_col}" >= {bounds[-1]}',
        ]
        return self.scan(name, predicates)

    def scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or subquery, using one partition and connection per predicate."""
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )


class StagingTable:
    """A staging table that is loaded while the target stays available, then renamed to replace it."""

    def __init__(self, database: Database, name: str):
        self.database = database
        self.target = name
        self.name = f"{name}_{uuid4().hex[:8]}"

    def write(self, df: DataFrame) -> int:
        """Load `df` into the staging table and return the row count.

        Data is materialized at full parallelism first, and tables are loaded one at a time. A task
        lost just after its commit inserts duplicates, so the load is retried on a row count mismatch.
        """
        database = self.database
        materialized_df, metrics = materialize_with_metrics(df, rows=F.count("*"))
        count_query = f"(SELECT COUNT(*) AS loaded FROM {self.name}) counted"
        for _ in range(LOAD_ATTEMPTS):
            with database.loading:
                materialized_df.write.jdbc(
                    database.url, self.name, "overwrite", database.properties
                )
                (loaded_count,) = database.scan(count_query).first()
            if loaded_count == metrics["rows"]:
                return metrics["rows"]
            logger.warning(
                "%s got %d rows instead of %d",
                self.target,
                loaded_count,
                metrics["rows"],
            )
        raise RuntimeError(
            f"{self.target} could not be loaded with each row exactly once"
        )

    def publish(self) -> None:
        """Replace the target table with the staging table."""
        database = self.database
        uses_rename_table = database.url.startswith(_RENAME_TABLE_URL_PREFIXES)
        rename_sql = (
            f"RENAME TABLE {self.name}"
            if uses_rename_table
            else f"ALTER TABLE {self.name} RENAME"
        )
        drop_statements = (
            [f"DROP TABLE {self.target}"] if database.has(self.target) else []
        )
        database.execute(*drop_statements, f"{rename_sql} TO {self.target}")

    def close(self) -> None:
        """Drop the staging table if it was not published."""
        if self.database.has(self.name):
            self.database.execute(f"DROP TABLE {self.name}")
