"""Sessionize a stream of orders to detect split or duplicate purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import interval, parse_time, time_bucket
from ordermill.jobs.kept_table import TableUpdate, IncrementalTable
from ordermill.operators.keys import semi_join_keys
from ordermill.operators.shapes import create_empty_df, stack
from ordermill.operators.skew import HotKeys, salted_join
from ordermill.plans.ledger import deduplicate_customers
from ordermill.schemas import LINE_NO
from ordermill.scratch import materialize
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse

PERSON_KEY = "customer_unique_id"
SESSION_GAP = timedelta(minutes=30)

_SLOT_KEY = [PERSON_KEY, "slot"]
_SESSION_BOUNDS = ["session_start", "session_end"]
_SESSION_SCHEMA = (
    f"{PERSON_KEY} string, session_start timestamp_ntz, session_end timestamp_ntz"
)
_VISIT_SCHEMA = f"{PERSON_KEY} string, order_id string, slot bigint"
_PARTIAL_SESSION_SCHEMA = (
    f"{_SESSION_SCHEMA}, slot bigint, repeated_id string, first_at timestamp_ntz, last_at timestamp_ntz, "
    "orders bigint"
)


class PurchaseSessions(IncrementalTable):
    """Maintain `purchase_sessions`: each person's sessions of purchases at most `SESSION_GAP` apart.

    Time is bucketed into slots of length `SESSION_GAP`, so a person's purchases within one slot
    share a session, and a session's slots are contiguous. A batch recomputes only the sessions that
    overlap its own or adjacent slots, and reads them as per-slot aggregates (only 48 slots a day).

    The job stores visits as state: one row per order and slot. A session's order count is its visit
    count, corrected for the rare orders that appear in several of its slots. Each slot is therefore
    stored as one row with its time range and visit count, plus one row per repeated order.
    """

    def __init__(self, warehouse: Warehouse, exports: Exports):
        super().__init__(warehouse, "purchase_sessions", [PERSON_KEY, "session_start"])
        customers = deduplicate_customers(exports).select("customer_id", PERSON_KEY)
        self._people = self.helper(
            "people", ["customer_id"], lambda: materialize(customers)
        )
        self._visits = self.helper(
            "visits", ["order_id", PERSON_KEY], lambda: self._none(_VISIT_SCHEMA)
        )
        self._pieces = self.helper(
            "pieces", [PERSON_KEY, "slot"], lambda: self._none(_PARTIAL_SESSION_SCHEMA)
        )

    def starting_rows(self) -> DataFrame:
        return self._none(f"{_SESSION_SCHEMA}, order_count bigint")

    def revise(self, orders: DataFrame) -> list[TableUpdate]:
        purchases = materialize(self._purchases(orders))
        visit_keys = purchases.select("order_id", PERSON_KEY)
        existing_visits = self._visits.lookup(visit_keys).withColumn(
            "known", F.lit(True)
        )
        is_repeated = F.count("*").over(Window.partitionBy(PERSON_KEY, "order_id")) > 1
        visits = materialize(
            stack([purchases, existing_visits])
            .groupBy(PERSON_KEY, "order_id", "slot")
            .agg(*_time_range_aggregates(), (1 - F.count("known")).alias("orders"))
            .withColumn("repeated_id", F.when(is_repeated, F.col("order_id")))
        )
        visited_slots = materialize(visits.select(*_SLOT_KEY).distinct())
        candidate_slots = _explode_slots(
            visited_slots, F.col("slot") - 1, F.col("slot") + 1
        )
        affected_sessions = self._pieces.lookup(candidate_slots).select(
            PERSON_KEY, *_SESSION_BOUNDS
        )
        slot_bounds = [
            time_bucket(F.col(bound), SESSION_GAP) for bound in _SESSION_BOUNDS
        ]
        existing_partials = self._pieces.lookup(
            materialize(_explode_slots(affected_sessions.distinct(), *slot_bounds))
        )
        partial_sessions = stack([materialize(existing_partials), visits])
        slots = materialize(_sessionize_slots(partial_sessions))
        repeated_orders = materialize(
            partial_sessions.select(*_SLOT_KEY, "repeated_id").dropna().distinct()
        )
        repeated_order_slots = semi_join_keys(
            slots.select(*_SLOT_KEY, *_SESSION_BOUNDS),
            repeated_orders.select(*_SLOT_KEY),
        )
        repeated_orders = materialize(
            repeated_orders.join(repeated_order_slots, _SLOT_KEY)
        )
        count_corrections = repeated_orders.groupBy(PERSON_KEY, *_SESSION_BOUNDS).agg(
            (F.count_distinct("repeated_id") - F.count("*")).alias("orders")
        )
        sessions = (
            stack([slots, count_corrections])
            .groupBy(PERSON_KEY, *_SESSION_BOUNDS)
            .agg(F.sum("orders").alias("order_count"))
        )
        old_and_new_starts = F.explode(
            F.array_compact(F.array("was", "session_start"))
        ).alias("session_start")
        return [
            TableUpdate(self._visits, visit_keys, visits),
            TableUpdate(
                self._pieces, slots.select(*_SLOT_KEY), stack([slots, repeated_orders])
            ),
            TableUpdate(
                self.table, slots.select(PERSON_KEY, old_and_new_starts), sessions
            ),
        ]

    def _purchases(self, orders: DataFrame) -> DataFrame:
        """Aggregate the batch into visits, each with its first and last purchase timestamp."""
        purchased_at = parse_time("order_purchase_timestamp")
        parsed_orders = materialize(
            orders.select(LINE_NO, "order_id", "customer_id", purchased_at.alias("at"))
        )
        customers = self._people.around(parsed_orders.select("customer_id").dropna())
        salting = HotKeys(parsed_orders, "customer_id").by(LINE_NO)
        return (
            salted_join(parsed_orders, customers, "customer_id", "inner", salting)
            .dropna(subset=[PERSON_KEY, "order_id", "at"])
            .groupBy(
                PERSON_KEY,
                "order_id",
                time_bucket(F.col("at"), SESSION_GAP).alias("slot"),
            )
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        )

    def _none(self, schema: str) -> DataFrame:
        return create_empty_df(self.spark, schema)


def _time_range_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _explode_slots(df: DataFrame, first_slot: Column, last_slot: Column) -> DataFrame:
    """Explode each row into (person, slot) rows from `first_slot` to `last_slot`, inclusive."""
    return df.select(
        PERSON_KEY, F.explode(F.sequence(first_slot, last_slot)).alias("slot")
    )


def _sessionize_slots(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate by person and slot and assign sessions; `was` holds the old session start."""
    person_window = Window.partitionBy(PERSON_KEY).orderBy("slot")
    gap = F.col("first_at") - F.lag("last_at").over(person_window)
    session_window = Window.partitionBy(PERSON_KEY, "session")
    return (
        partial_sessions.groupBy(*_SLOT_KEY)
        .agg(
            *_time_range_aggregates(),
            F.sum("orders").alias("orders"),
            F.max("session_start").alias("was"),
        )
        .withColumn("breaks", gap > interval(SESSION_GAP))
        .withColumn("session", F.count_if("breaks").over(person_window))
        .withColumn("session_start", F.min("first_at").over(session_window))
        .withColumn("session_end", F.max("last_at").over(session_window))
        .drop("breaks", "session")
    )
