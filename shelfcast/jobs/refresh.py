"""Incrementally refresh a stored panel with late-arriving orders, reviews and status changes.

Changes in a batch propagate from orders to product-days to products, whose date spans and scaling
statistics may change. Each step appends only the changed rows.

Every write is an upsert, so applying a batch is idempotent. An interrupted merge leaves the
previous panel readable until the same batch is retried.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.ledger import SalesLedger
from shelfcast.operators import sales
from shelfcast.operators.joins import join_in_place
from shelfcast.operators.panel import (
    complete_panel,
    filter_eligible,
    spans_with_scale_stats,
    series_spans,
)
from shelfcast.runtime import map_concurrently, staged, get_shuffle_partitions
from shelfcast.settings import PRODUCT_DATE_KEYS, MIN_HISTORY_DAYS, PRODUCT_COL
from shelfcast.sources import files
from shelfcast.sources.keyed_table import ROWS_PER_BUCKET, KeyedTable
from shelfcast.sources.schemas import STATUS_CHANGES

# A panel row is stale if its date was revised or is outside the stored span, or if its product's
# scaling statistics changed.
_IS_STALE_SQL = """
    stored IS NULL
    OR date NOT BETWEEN stored.first_date AND stored.last_date
    OR (sales_min, sales_max, review_max) != (stored.sales_min, stored.sales_max, stored.review_max)
    OR array_contains(revised_dates, date)"""


def refreshed_panel_path(base_dir: str) -> str:
    """Return the path from which other jobs can read the panel maintained in ``base_dir``."""
    return files.join(base_dir, "panel")


def refresh_panel(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    base_dir: str,
    min_history_days: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Merge one batch into the panel in ``base_dir`` and return the updated panel.

    The first batch creates the panel, and the result always equals a full rebuild from all batches.
    An order must arrive with all its items once it is settled, after which its purchase time is
    final. Reviews may arrive before or after their order and are identified by ``review_seq``.
    """
    tables = _PanelTables(orders.sparkSession, base_dir)
    lines = sales.dated_order_lines(orders, tables.lines.deal(items), join_in_place)
    updates = {tables.lines: lines, tables.reviews: _with_review_seq(reviews)}
    map_concurrently(tables.spark, lambda table: table.upsert(updates[table]), updates)
    affected_order_ids = orders.select("order_id").union(
        updates[tables.reviews].select("order_id")
    )
    return tables.rebuild(affected_order_ids, min_history_days)


def retract_orders(
    changes: DataFrame, base_dir: str, min_history_days: int = MIN_HISTORY_DAYS
) -> DataFrame:
    """Apply order status changes to the panel in ``base_dir`` and return the updated panel.

    Orders that are no longer delivered are removed from their purchase date's totals, and newly
    delivered orders are added. Days and products that no longer qualify are deleted. Changes may
    arrive out of sequence, even before the order itself. Changes with a null field are ignored.
    """
    tables = _PanelTables(changes.sparkSession, base_dir)
    if not tables.panel.exists():
        raise FileNotFoundError(f"no refreshed panel is stored in {base_dir}")
    valid_changes = STATUS_CHANGES.conform(changes).dropna()
    tables.changes.upsert(valid_changes.distinct())
    return tables.rebuild(valid_changes.select("order_id"), min_history_days)


class _PanelTables:
    """State tables for a refresh: three keyed by order, the ledger by date, and three by product."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        n_buckets = get_shuffle_partitions(spark)
        self.lines = KeyedTable(
            spark, files.join(base_dir, "lines"), ["order_id", PRODUCT_COL], n_buckets
        )
        self.reviews = KeyedTable(
            spark, files.join(base_dir, "reviews"), ["order_id", "review_seq"]
        )
        self.changes = KeyedTable(
            spark, files.join(base_dir, "changes"), ["order_id", "change_seq"]
        )
        self.ledger = SalesLedger(spark, base_dir, "sales")
        self.days = KeyedTable(
            spark, files.join(base_dir, "selling_days"), PRODUCT_DATE_KEYS, n_buckets
        )
        self.panel = KeyedTable(
            spark, refreshed_panel_path(base_dir), PRODUCT_DATE_KEYS
        )
        self.spans = KeyedTable(spark, files.join(base_dir, "spans"), [PRODUCT_COL])

    def rebuild(self, order_ids: DataFrame, min_history_days: int) -> DataFrame:
        """Propagate the current state of the given orders to the panel and return the panel."""
        ratings = sales.aggregate_order_reviews(
            self.reviews.matching(order_ids, exact=False)
        )
        lines = self.lines.matching(order_ids)
        lines = join_in_place(
            lines, ratings.select("order_id", "review_score"), "order_id", "left"
        )
        if self.changes.exists():
            changes = self.changes.matching(order_ids, exact=False)
            lines = sales.with_latest_status(lines, changes, join_in_place)
        with staged(lines, "lines") as revised_lines:
            revised_days = revised_lines.select(*PRODUCT_DATE_KEYS)
            self.days.upsert(self.ledger.post(revised_lines), replacing=revised_days)
            self._revise_panel(revised_days, min_history_days)
        return self.panel.read()

    def _revise_panel(self, revised_days: DataFrame, min_history_days: int) -> None:
        """Upsert stale panel rows, using the stored spans to find them without scanning the panel."""
        products = revised_days.select(PRODUCT_COL)
        daily_sales = self.days.matching(products)
        with staged(
            spans_with_scale_stats(daily_sales, PRODUCT_COL, min_history_days), "spans"
        ) as spans:
            stored_spans = (
                self.spans.matching(products) if self.spans.exists() else spans.limit(0)
            )
            self.spans.upsert(_build_pending_spans(stored_spans.union(spans)))
            stored_spans = stored_spans.select(
                PRODUCT_COL, F.struct("*").alias("stored")
            )
            dates = revised_days.groupBy(PRODUCT_COL).agg(
                F.collect_set("date").alias("revised_dates")
            )
            panel = self._panel_for(spans)
            product_state = join_in_place(stored_spans, dates, PRODUCT_COL)
            eligible = panel.deal(
                filter_eligible(daily_sales, PRODUCT_COL, min_history_days)
            )
            joined = join_in_place(eligible, product_state, PRODUCT_COL, "left")
            obsolete_days = _find_obsolete_days(panel.deal(stored_spans), spans)
            panel.upsert(complete_panel(joined, only=_IS_STALE_SQL), obsolete_days)
            self.spans.upsert(spans, replacing=products)

    def _panel_for(self, spans: DataFrame) -> KeyedTable:
        """Return the panel table, giving a new table enough buckets for all the days in ``spans``.

        Products are partitioned into buckets before gap filling, so filled rows are never shuffled.
        """
        if self.panel.exists():
            return self.panel
        n_days = spans.agg(F.sum("days_active")).first()[0] or 0
        n_buckets = max(
            get_shuffle_partitions(self.spark), math.ceil(n_days / ROWS_PER_BUCKET)
        )
        return KeyedTable(self.spark, self.panel.path, PRODUCT_DATE_KEYS, n_buckets)


def _build_pending_spans(spans: DataFrame) -> DataFrame:
    """Return one span per product that covers all its ``spans``, with null scaling statistics.

    These are stored while the panel is being written, so the next run after an interruption treats
    all of the product's rows as stale.
    """
    endpoints = spans.selectExpr(
        PRODUCT_COL, "explode(array(first_date, last_date)) AS date"
    )
    return spans.limit(0).unionByName(series_spans(endpoints), allowMissingColumns=True)


def _find_obsolete_days(stored_spans: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the stored days outside each product's current span, or all of them if it has none."""
    current_dates_sql = "coalesce(sequence(first_date, last_date), array())"
    obsolete_dates_sql = f"array_except(sequence(stored.first_date, stored.last_date), {current_dates_sql})"
    joined = join_in_place(stored_spans, spans, PRODUCT_COL, "left")
    return joined.selectExpr(PRODUCT_COL, f"explode({obsolete_dates_sql}) AS date")


def _with_review_seq(reviews: DataFrame) -> DataFrame:
    review_seq = F.coalesce(
        "review_seq", F.raise_error("a refresh needs a review_seq on every review")
    )
    return reviews.filter("order_id IS NOT NULL").select(
        review_seq.alias("review_seq"),
        "order_id",
        "review_score",
        "review_creation_date",
    )
