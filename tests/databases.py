"""An embedded Derby test database that runs in the local Spark JVM and needs no server."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def create_embedded_database(spark: SparkSession, directory: Path) -> str:
    """Return a JDBC URL that creates a Derby database in `directory` on first connection."""
    system = spark._jvm.java.lang.System
    system.setProperty("derby.stream.error.file", str(directory / "derby.log"))
    return f"jdbc:derby:{directory}/database;create=true"
