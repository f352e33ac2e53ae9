"""Embedded Derby test database that runs in the Spark JVM and needs no server or port."""

import uuid
from datetime import date

from pyspark.sql import SparkSession

from tallymill.sources.database import Database

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
TABLE_COLUMNS = {
    "user_session_channel": "userid BIGINT, sessionid BIGINT, channel VARCHAR(100)",
    "session_timestamp": "sessionid BIGINT, ts TIMESTAMP",
    "payments": "paid_on DATE, amount DOUBLE",
    "visits": "token VARCHAR(64), channel VARCHAR(100), paid BOOLEAN",
}


def create_session_database(spark: SparkSession, **tables: list[tuple]) -> Database:
    """Create an in-memory database with the given tables in the ``raw_data`` schema."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java = spark._jvm.java
    java.lang.Class.forName(DERBY_DRIVER)
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    # Derby cannot store timestamps in a DST gap of the JVM time zone, so switch to UTC while inserting.
    original_time_zone = java.util.TimeZone.getDefault()
    java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone("UTC"))
    try:
        statement = connection.createStatement()
        for table_name, rows in tables.items():
            statement.execute(
                f"CREATE TABLE raw_data.{table_name} ({TABLE_COLUMNS[table_name]})"
            )
            for row in rows:
                statement.execute(
                    f"INSERT INTO raw_data.{table_name} VALUES ({', '.join(map(_to_sql_literal, row))})"
                )
    finally:
        java.util.TimeZone.setDefault(original_time_zone)
        connection.close()
    return Database(url, DERBY_DRIVER, connections=4)


def _to_sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return (
        "'" + str(value).replace("'", "''") + "'"
        if isinstance(value, (str, date))
        else str(value)
    )
