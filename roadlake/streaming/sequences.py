"""Streaming detection of sequence patterns in each city's alerts.

An alert that arrives days late can create or invalidate a match, so no row is ever final and a
state store would have to hold the full history. The history is stored in a table partitioned by
event day instead. A pattern spans a few minutes at most, so each batch recomputes only the time
slots around its own alerts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.dates import DAY_US, time_bucket_index
from roadlake.operators.joins import attach
from roadlake.operators.ranking import last_per_key
from roadlake.sources.alerts import decode_valid_alerts
from roadlake.streaming.runner import LiveJob, start
from roadlake.streaming.tables import LiveTable, merge_latest_by_key
from roadlake.views.alerts import (
    ESCALATION_WINDOW_US,
    FOLLOW_UP_WINDOW_US,
    count_follow_ups,
    find_escalations,
)


@dataclass(frozen=True)
class SequencePattern:
    """A pattern in a city's alerts.

    Each match depends only on that city's alerts from ``starts_at`` to ``reach_us`` after it.
    """

    name: str
    find: Callable[[DataFrame], DataFrame]
    schema: str
    keys: Sequence[str]
    starts_at: str
    reach_us: int

    def find_slotted(self, alerts: DataFrame) -> DataFrame:
        """Find matches and add the stored columns: start ``slot`` and validity flag ``holds``."""
        slot = time_bucket_index(F.col(self.starts_at), self.reach_us)
        return self.find(alerts).withColumns({"slot": slot, "holds": F.lit(True)})


ESCALATIONS = SequencePattern(
    name="escalations",
    find=find_escalations,
    schema=(
        "city string, started_at timestamp, ended_at timestamp, from_severity int, to_severity int"
    ),
    keys=("city", "started_at"),
    starts_at="started_at",
    reach_us=ESCALATION_WINDOW_US,
)

FOLLOW_UPS = SequencePattern(
    name="follow_ups",
    find=count_follow_ups,
    schema=(
        "message_id bigint, city string, event_time timestamp, follow_ups bigint,"
        " first_follow_up timestamp"
    ),
    keys=("message_id",),
    starts_at="event_time",
    reach_us=FOLLOW_UP_WINDOW_US,
)


def escalations(messages: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Maintain a table of severity escalations; a late alert may add or retract one."""
    return start_pattern_stream(ESCALATIONS, messages, folder, every)


def follow_ups(messages: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Maintain a table of top-severity alerts with their current follow-up counts."""
    return start_pattern_stream(FOLLOW_UPS, messages, folder, every)


def start_pattern_stream(
    pattern: SequencePattern, messages: DataFrame, folder: str, every: str | None
) -> LiveJob:
    """Incrementally maintain a table of the pattern's matches over all alerts received so far."""
    spark = messages.sparkSession
    slot = time_bucket_index(F.col("event_time"), pattern.reach_us).alias("slot")
    alerts = decode_valid_alerts(messages).select(
        "message_id", "city", "event_time", "severity", slot
    )
    day_partition = F.floor(F.col("slot") / (DAY_US // pattern.reach_us))
    history_table = LiveTable(
        spark, f"{folder}/alert_history", alerts.schema, day_partition
    )
    schema = f"{pattern.schema}, slot bigint, holds boolean"
    matches_table = LiveTable(
        spark,
        f"{folder}/{pattern.name}",
        schema,
        day_partition,
        merge_latest_by_key(*pattern.keys),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_alerts = history_table.add(batch_df, batch_id)
        if batch_id == 0:
            updates_df = pattern.find_slotted(new_alerts)
        else:
            nearby_slots = _neighbouring_slots(new_alerts, 1)
            existing_alerts = history_table.read(batch_id, nearby_slots)
            existing_matches = matches_table.read(batch_id, nearby_slots)
            updates_df = _recompute_affected_matches(
                pattern, new_alerts, existing_alerts, existing_matches.filter("holds")
            )
        matches_table.add(updates_df, batch_id)

    query = start(
        alerts.writeStream.foreachBatch(process_batch), folder, pattern.name, every
    )
    return LiveJob(
        [query], lambda: matches_table.read().filter("holds").drop("slot", "holds")
    )


def _recompute_affected_matches(
    pattern: SequencePattern,
    new_alerts: DataFrame,
    existing_alerts: DataFrame,
    existing_matches: DataFrame,
) -> DataFrame:
    """Recompute the matches that ``new_alerts`` may affect, with tombstones for invalidated ones.

    A slot is as long as the pattern's maximum duration. An alert therefore only affects matches
    that start in its own slot or the previous one, and those depend on nothing past the next slot.
    """
    min_slot, max_slot = new_alerts.agg(F.min("slot") - 1, F.max("slot") + 1).first()

    def filter_nearby_slots(df: DataFrame, slots_after: int) -> DataFrame:
        in_range_df = df.filter(F.col("slot").between(min_slot, max_slot))
        return attach(
            in_range_df,
            _neighbouring_slots(new_alerts, slots_after),
            ["city", "slot"],
            "left_semi",
        )

    current_matches = filter_nearby_slots(
        pattern.find_slotted(
            filter_nearby_slots(existing_alerts, 1).unionByName(new_alerts)
        ),
        0,
    )
    tombstones = filter_nearby_slots(existing_matches, 0).withColumn(
        "holds", F.lit(False)
    )
    return last_per_key(
        current_matches.unionByName(tombstones), pattern.keys, ["holds"]
    )


def _neighbouring_slots(alerts: DataFrame, slots_after: int) -> DataFrame:
    """Return each alert's city with every slot from ``slot - 1`` to ``slot + slots_after``."""
    nearby_slot = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + slots_after))
    return alerts.select("city", "slot").distinct().withColumn("slot", nearby_slot)
