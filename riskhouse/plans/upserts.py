"""Merging arriving incident versions into a stored table.

:func:`append_versions` writes only what arrived, and lists the stored versions that give way to it.

:func:`upsert_versions` is for tables that others are derived from month by month.  An incident's id
begins with the date of the event.  New events are added as files of their month; a month is written
again only when one of its stored events has a newer version.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskhouse.operators.joins import BROADCAST_ID_LIMIT, broadcast_if_bounded
from riskhouse.operators.staging import newest_versions
from riskhouse.sources.tables import TableStore, checkpointed

_MONTH_OF_ID = 10**9  # ids are yyyymmdd and seven more digits


def event_month(event_id: str) -> Column:
    return F.expr(f"{event_id} div {_MONTH_OF_ID}").cast("string")


@dataclass
class Upsert:
    """What a merge changes, and the table ready to commit."""

    months: list[str]  # written again; the others only gain rows
    written: DataFrame  # the rows in new files: whole months, and new events
    arrived: DataFrame  # the new events and newer versions
    replaced: DataFrame  # the stored versions that give way to newer ones
    table: dict


def stage_by_month(store: TableStore, name: str, df: DataFrame, event_id: str, months: Iterable[str]) -> dict:
    """Table ``name`` without these months and with the rows of ``df`` added, ready to commit.

    Each task writes a file per month it has, so ``df`` should lie by month.
    """
    rows = df.withColumn("event_month", event_month(event_id))
    return store.with_parts(name, store.stage(rows, name, part="event_month"), months)


def _known_events(store: TableStore, stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The stored version of each arriving event, and whether the arriving one is ``newer``."""
    ids = broadcast_if_bounded(newest.select("eventid", F.col("ingested_at").alias("arrived_at")), BROADCAST_ID_LIMIT)
    newer = F.coalesce(F.col("arrived_at") > F.col("ingested_at"), F.col("arrived_at").isNotNull() & F.col("ingested_at").isNull())
    known = stored.select("eventid", "ingested_at").join(ids, "eventid")
    return checkpointed(known.select("eventid", "ingested_at", newer.alias("newer")), store, "work/known_events")


@dataclass
class Appended:
    """What :func:`append_versions` changes, and the table ready to commit."""

    arrived: DataFrame  # the new events and newer versions
    replaced: DataFrame  # the stored versions that give way to newer ones
    table: dict


def append_versions(store: TableStore, name: str, versions: DataFrame) -> Appended:
    """The newest version of each event over table ``name`` and ``versions``; nothing is committed yet.

    What is written grows with ``versions``, not with the table.  The same versions merged again,
    or older ones, change nothing.
    """
    newest = newest_versions(versions, store)
    if not store.exists(name):
        added = store.stage(newest, name)
        return Appended(store.open(added), newest.limit(0), store.with_changes(name, added))
    stored = store.read(name)
    known = _known_events(store, stored, newest)
    unchanged = broadcast_if_bounded(known.where("not newer").select("eventid"), BROADCAST_ID_LIMIT)
    added = store.stage(newest.join(unchanged, "eventid", "left_anti").select(*newest.columns), name)
    outdated = known.where("newer").select("eventid", "ingested_at")
    count = outdated.count()
    gone = store.stage(outdated, f"{name}/replaced") | {"rows": count} if count else None
    ids = outdated.select("eventid")
    replaced = stored.join(F.broadcast(ids) if count <= BROADCAST_ID_LIMIT else ids, "eventid", "left_semi")
    return Appended(store.open(added), replaced, store.with_changes(name, added, gone))


def upsert_versions(store: TableStore, name: str, versions: DataFrame) -> Upsert:
    """The newest version of each event over table ``name`` and ``versions``; nothing is committed yet.

    The same versions merged again, or older ones, change nothing.
    """
    newest = newest_versions(versions, store)
    month = event_month("eventid")
    stored, known = newest.limit(0), None
    if store.exists(name):
        touched = [r[0] for r in newest.select(month).distinct().collect()]
        stored = store.read(name, touched)
        known = _known_events(store, stored, newest)
    if known is None:
        months, arrived, kept, replaced = [], newest, stored, stored
    else:
        outdated = broadcast_if_bounded(known.where("newer").select("eventid"), BROADCAST_ID_LIMIT)
        unchanged = broadcast_if_bounded(known.where("not newer").select("eventid"), BROADCAST_ID_LIMIT)
        months = [r[0] for r in known.where("newer").select(month).distinct().collect()]
        arrived = newest.join(unchanged, "eventid", "left_anti")
        kept = store.read(name, months).join(outdated, "eventid", "left_anti")
        replaced = store.read(name, months).join(outdated, "eventid", "left_semi")
    # Kept rows lie by month already.
    by_month = arrived.withColumn("event_month", month).repartition("event_month")
    staged = store.stage(kept.withColumn("event_month", month).unionByName(by_month), name, part="event_month")
    return Upsert(months, store.open(staged), arrived, replaced, store.with_parts(name, staged, months))
