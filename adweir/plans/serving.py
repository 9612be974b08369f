"""Query that runs a test load of the serving database."""

from pyspark.sql import DataFrame, SparkSession

from adweir.jobs.serving import serve_events, serve_metrics
from adweir.operators.quality import union_all
from adweir.schemas import MONEY_TOTAL_TYPE
from adweir.sources.database import Database, in_process_database
from adweir.sources.tables import conform_to_schema
from adweir.sources.warehouse import TABLE_NAMES, Warehouse

URL_SETTING = "spark.adweir.serving.url"

_TOTALS = {
    "table_name": "string",
    "n": "bigint",
    "cost": MONEY_TOTAL_TYPE,
    "revenue": MONEY_TOTAL_TYPE,
}


def serving_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, then query the database for each table's row count, cost and revenue.

    Uses the JDBC URL in ``spark.adweir.serving.url``, falling back to an in-process database if
    it is not set.
    """
    url = spark.conf.get(URL_SETTING, None)
    database = Database(spark, url) if url else in_process_database(spark)
    warehouse = Warehouse.at(spark, data_dir)
    serve_events(warehouse, database)
    tables = [TABLE_NAMES["silver"], *serve_metrics(warehouse, database)]
    totals_df = union_all(
        database.query(f"""SELECT '{table}' AS "table_name", COUNT(*) AS "n",
                COALESCE(SUM("cost"), 0) AS "cost", COALESCE(SUM("revenue"), 0) AS "revenue"
                FROM "{table}" """) for table in tables
    )
    return conform_to_schema(totals_df, _TOTALS)
