"""Store order lines so that daily totals can be recomputed incrementally."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.joins import join_in_place
from shelfcast.operators.sales import daily_totals, filter_status
from shelfcast.settings import PRODUCT_DATE_KEYS, PRODUCT_COL
from shelfcast.sources import files
from shelfcast.sources.keyed_table import KeyedTable


class SalesLedger:
    """Delivered order lines, sorted by purchase date so that recent dates span only a few files."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str) -> None:
        self._table = KeyedTable(
            spark, files.join(base_dir, name), ["date", PRODUCT_COL, "order_id"]
        )

    def post(self, lines: DataFrame, may_retract: bool = True) -> DataFrame:
        """Upsert order lines and return totals for the affected product-days that have sales.

        Lines whose order is not delivered are deleted. The operation is idempotent.
        If all orders are delivered, ``may_retract=False`` avoids writing a tombstone per line.
        """
        keys = self._table.keys
        delivered = filter_status(lines).select(*keys, "units", "price", "review_score")
        self._table.upsert(
            delivered, replacing=lines.select(keys) if may_retract else None
        )
        affected_days = lines.select(*PRODUCT_DATE_KEYS)
        totals = daily_totals(
            self._table.matching(affected_days, exact=False), units="units"
        )
        return join_in_place(
            totals, affected_days.distinct(), PRODUCT_DATE_KEYS, "left_semi"
        )
