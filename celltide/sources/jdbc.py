"""Export targets that a job overwrites in full: JDBC tables or Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from celltide.runtime import is_local_mode, get_shared_folder
from celltide.sources.tables import Table

URL_SETTING = "spark.celltide.jdbc.url"
WRITE_ATTEMPTS = 3

_LOG = logging.getLogger(__name__)

RECOMMENDATION_SCHEMA = "Uid STRING, results STRING"
RECOMMENDATION_COLUMN_TYPES = "Uid VARCHAR(32), results VARCHAR(4000)"


class ExportTarget(Protocol):
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""

    def read(self) -> DataFrame:
        """Return the table's contents."""


@dataclass(frozen=True)
class JdbcTable:
    """A database table. ``properties`` holds the credentials and any other JDBC options."""

    spark: SparkSession
    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)
    column_types: str = RECOMMENDATION_COLUMN_TYPES
    connections: int = 8

    def replace(self, rows: DataFrame) -> None:
        """Load a staging table and swap it in. Readers see either all old rows or all new rows.

        The table stays readable if any statement fails. Each run uses unique temporary table names,
        so when two runs overlap the later swap wins. ``rows`` is evaluated more than once.
        """
        run_id = uuid4().hex[:8]
        staging_table = f"{self.table}_new_{run_id}"
        backup_table = f"{self.table}_old_{run_id}"
        try:
            self._fill(staging_table, rows)
            self._swap(staging_table, backup_table)
        except BaseException:
            self._tidy(f"DROP TABLE {staging_table}")
            raise
        self._tidy(f"DROP TABLE {backup_table}")

    def _fill(self, staging_table: str, rows: DataFrame) -> None:
        """Load the staging table, retrying if its row count does not match.

        A task that is lost just after committing is rerun and inserts duplicate rows.
        """
        options = {
            "createTableColumnTypes": self.column_types,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        expected_count = rows.count()
        for _ in range(WRITE_ATTEMPTS):
            rows.write.jdbc(self.url, staging_table, "overwrite", options)
            if (
                self._query(
                    f"(SELECT count(*) AS n FROM {staging_table}) counted"
                ).first()[0]
                == expected_count
            ):
                # Create the target table if it is missing, so the swap needs no first-run case.
                rows.limit(0).write.jdbc(self.url, self.table, "ignore", options)
                return
        raise RuntimeError(
            f"{staging_table} does not hold the {expected_count} rows that were written"
        )

    def _swap(self, staging_table: str, backup_table: str) -> None:
        try:
            self._execute(
                build_rename_statements(
                    self.url, (self.table, backup_table), (staging_table, self.table)
                )
            )
        except BaseException:
            # Without transactional DDL, the first rename may already have been applied.
            self._tidy(*build_rename_statements(self.url, (backup_table, self.table)))
            raise

    def _tidy(self, statement: str) -> None:
        """Run a best-effort cleanup statement whose failure must not mask the export's outcome."""
        try:
            self._execute([statement])
        except Py4JError:
            _LOG.warning(
                "%s did not succeed; the table may never have been made", statement
            )

    def _execute(self, statements: Iterable[str]) -> None:
        """Run the statements in a single transaction."""
        jvm = self.spark._jvm
        connection_props = jvm.java.util.Properties()
        for name, value in self.properties.items():
            connection_props.setProperty(name, value)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, connection_props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def read(self) -> DataFrame:
        return self._query(self.table)

    def _query(self, source: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, source, properties=dict(self.properties))


def build_rename_statements(url: str, *renames: tuple[str, str]) -> list[str]:
    """Build the statements that apply ``renames`` in order, in the database's SQL dialect.

    MySQL auto-commits DDL, but can rename several tables atomically in one statement.
    """
    dialect = url.split(":")[1]
    if dialect in ("mysql", "mariadb"):
        return ["RENAME TABLE " + ", ".join(f"{old} TO {new}" for old, new in renames)]
    renames = [(old, new.rpartition(".")[2]) for old, new in renames]
    if dialect in ("derby", "db2"):
        return [f"RENAME TABLE {old} TO {new}" for old, new in renames]
    return [f"ALTER TABLE {old} RENAME TO {new}" for old, new in renames]


def get_recommendation_target(spark: SparkSession, table: str) -> ExportTarget:
    """Return the default export target for recommendations.

    Uses the database at ``spark.celltide.jdbc.url`` if set. Otherwise, a local session falls back
    to the in-memory Derby bundled with Spark. Executors in other processes cannot reach it, so a
    cluster falls back to a Parquet table in the shared folder. Both fallbacks log a warning.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return JdbcTable(spark, url, table)
    if is_local_mode(spark):
        _LOG.warning(
            "%s is not set: exporting to %s in this process's memory",
            URL_SETTING,
            table,
        )
        return JdbcTable(spark, get_embedded_database_url(spark), table)
    path = f"{get_shared_folder(spark)}/exports/{table}"
    _LOG.warning("%s is not set: exporting to the Parquet table %s", URL_SETTING, path)
    return Table(spark, path, RECOMMENDATION_SCHEMA)


def get_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of an in-memory Derby database in the driver JVM. It opens no port."""
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return "jdbc:derby:memory:celltide;create=true"
