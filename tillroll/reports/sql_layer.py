"""Current-state tables and the four main reports for SQL users.

Summing the raw lake data counts every resent event and every snapshot. The published tables are deduplicated:

- ``current_purchases`` and ``current_items``: the latest event per id, whether valid or not;
- ``current_history``: the latest history row per purchase;
- ``purchase_versions``: distinct history rows, with the snapshot dates they appear in as ``listed_on``;
- ``paid_revenue``: revenue by producer, product and release year.

The reports are views over these tables. Use ``SET VARIABLE`` to choose the dates and the year.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, collect_set, sort_array, year

from tillroll.plans.history import newest_rows
from tillroll.plans.revenue import get_latest_events, get_paid_sales_from_states
from tillroll.plans.states import find_hot_items
from tillroll.session import run_concurrently
from tillroll.sources.editions import PublishedVersion, register_published_tables
from tillroll.sources.schemas import HISTORY, PRODUCT_ITEM, PURCHASE

# Session variables that parameterize the views, with their types and defaults.
VARIABLES = {
    "reference_date": "DATE DEFAULT current_date()",
    "first_day": "DATE DEFAULT DATE '1900-01-01'",
    "last_day": "DATE DEFAULT DATE '9999-12-31'",
    "revenue_year": "INT DEFAULT year(current_date())",
}

DAILY_GMV_SQL = """
    SELECT order_date, subsidiary, double(round(sum(try_cast(purchase_value AS DECIMAL(28, 6))), 2)) AS gmv,
           count(*) AS purchase_count
    FROM {rows} GROUP BY order_date, subsidiary
"""
ROWS_AS_OF_SQL = """(
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY
            array_max(filter(listed_on, day -> day <= session.reference_date)) DESC,
            order_date DESC, release_date DESC, purchase_status DESC, purchase_value DESC, subsidiary DESC) AS place
        FROM purchase_versions
        WHERE listed_on[0] <= session.reference_date AND transaction_date BETWEEN session.first_day AND session.last_day
    ) WHERE place = 1
)"""
VIEWS = {
    "gmv_current": DAILY_GMV_SQL.format(rows="current_history"),
    "gmv_as_of": DAILY_GMV_SQL.format(rows=ROWS_AS_OF_SQL),
    "top_producers": """
        SELECT producer_id, sum(cents) / 100 AS total_revenue FROM paid_revenue
        WHERE release_year = session.revenue_year
        GROUP BY producer_id ORDER BY sum(cents) DESC NULLS LAST, producer_id NULLS LAST LIMIT 50
    """,
    "top_products": """
        SELECT producer_id, product_id, total_revenue FROM (
            SELECT producer_id, product_id, sum(cents) / 100 AS total_revenue, row_number() OVER (
                PARTITION BY producer_id ORDER BY sum(cents) DESC NULLS LAST, product_id NULLS LAST) AS place
            FROM paid_revenue GROUP BY producer_id, product_id
        ) WHERE place <= 2
    """,
}
ALL_REPORTS_SQL = """
    SELECT 'gmv_current' AS report, order_date, subsidiary, NULL AS producer_id, NULL AS product_id, gmv AS amount
    FROM gmv_current
    UNION ALL SELECT 'gmv_as_of', order_date, subsidiary, NULL, NULL, gmv FROM gmv_as_of
    UNION ALL SELECT 'top_producers', NULL, NULL, producer_id, NULL, total_revenue FROM top_producers
    UNION ALL SELECT 'top_products', NULL, NULL, producer_id, product_id, total_revenue FROM top_products
"""


def publish(
    purchase_events: DataFrame, item_events: DataFrame, history: DataFrame, folder: str
) -> None:
    """Publish a new version of the tables to ``folder``."""
    spark = history.sparkSession
    version = PublishedVersion.begin(spark, folder)
    snapshot_dates = sort_array(collect_set("snapshot_date")).alias("listed_on")
    tables = {
        "current_purchases": get_latest_events(purchase_events, PURCHASE).select(
            *PURCHASE.columns
        ),
        "current_items": get_latest_events(item_events, PRODUCT_ITEM).select(
            *PRODUCT_ITEM.columns
        ),
        "purchase_versions": history.groupBy(
            HISTORY.key, *HISTORY.payload, "transaction_date"
        ).agg(snapshot_dates),
    }
    purchases, items, distinct_history = run_concurrently(
        spark, lambda name: version.write(name, tables[name]), tables
    )

    with_latest_snapshot = distinct_history.withColumn(
        "snapshot_date", array_max("listed_on")
    )
    version.write(
        "current_history", newest_rows(with_latest_snapshot).select(*HISTORY.columns)
    )
    sales = get_paid_sales_from_states(purchases, items, find_hot_items(purchases))
    by_product = sales.groupBy(
        year("release_date").alias("release_year"), "producer_id", "product_id"
    )
    version.write("paid_revenue", by_product.agg(F.sum("cents").alias("cents")))
    version.publish()


def register_tables_and_views(spark: SparkSession, folder: str) -> None:
    """Register the latest tables published in ``folder``, plus the report views if they are this module's tables."""
    if "purchase_versions" in register_published_tables(spark, folder):
        for name, declaration in VARIABLES.items():
            spark.sql(f"DECLARE OR REPLACE VARIABLE {name} {declaration}")
        for name, statement in VIEWS.items():
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")


def set_variables(spark: SparkSession, values: Mapping[str, object]) -> None:
    """Set the given session variables, which must be defined in ``VARIABLES``."""
    for name, value in values.items():
        if name not in VARIABLES:
            raise ValueError(
                f"the reports have no variable {name}; they take {sorted(VARIABLES)}"
            )
        spark.sql(
            f"SET VARIABLE {name} = CAST(:value AS {VARIABLES[name].split()[0]})",
            args={"value": str(value)},
        )
