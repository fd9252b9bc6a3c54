"""Keep the incident fact current as incident versions arrive, without a full rebuild.

The newest version of each event, the fact and the narratives are stored by event month.  A
micro-batch merges its versions into them and derives the fact and narratives of the rows that
this writes: new events, and months with a newer version.  The other dimensions gain the members that are new.  All tables switch with one
commit that carries the batch number, so readers never see a fact without its dimensions and a
replayed batch changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskhouse.operators import dimensions as dims
from riskhouse.operators import staging
from riskhouse.operators.fact import fact_attacks
from riskhouse.plans.upserts import stage_by_month, upsert_versions
from riskhouse.plans.warehouse import CONCURRENT_WRITES
from riskhouse.sources.tables import TableStore, checkpointed

VERSIONS = "raw/incident_versions"
GROWING_DIMENSIONS = {
    "dim_country": ("country_id", dims.dim_country),
    "dim_attack": ("attack_id", dims.dim_attack),
    "dim_target": ("target_id", dims.dim_target),
    "dim_weapon": ("weapon_id", dims.dim_weapon),
    "dim_perpetrator": ("perpetrator_id", dims.dim_perpetrator),
    "dim_date": ("date_id", dims.dim_date),
    "dim_location": ("location_id", dims.dim_location),
}


def update_fact(batch: DataFrame, batch_id: int, annual_econ: DataFrame, store: TableStore) -> None:
    """Merge one batch of raw incident versions into the stored fact and its dimensions."""
    done = store.note("fact_batch")
    if done is not None and batch_id <= done:
        return
    merged = upsert_versions(store, VERSIONS, batch)
    stg = staging.stage_current(merged.written)
    months = merged.months

    def with_new_members(name: str) -> dict:
        key, members_of = GROWING_DIMENSIONS[name]
        members = members_of(stg)
        if store.exists(name):
            members = members.join(store.read(name).select(key), key, "left_anti")
        return store.with_parts(name, store.stage(members, name), [])

    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        staged = {name: pool.submit(with_new_members, name) for name in GROWING_DIMENSIONS}
        fact = fact_attacks(stg, annual_econ)
        staged["fact_attacks"] = pool.submit(stage_by_month, store, "fact_attacks", fact, "event_id", months)
        narratives = dims.dim_narrative(stg)
        staged["dim_narrative"] = pool.submit(stage_by_month, store, "dim_narrative", narratives, "original_event_id", months)
        changes = {VERSIONS: merged.table} | {name: write.result() for name, write in staged.items()}
    countries = store.open(changes["dim_country"])
    changes["dim_economy"] = store.stage(dims.dim_economy(annual_econ, countries), "dim_economy")
    store.commit(changes, {"fact_batch": batch_id})


def start_fact_updates(
    arrivals: DataFrame, annual_econ: DataFrame, store: TableStore, checkpoint_path: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Start the upsert query over a streaming DataFrame of raw incident versions.

    ``annual_econ`` is the yearly index that facts refer to.  Progress lives under
    ``checkpoint_path``, which belongs to one ``store``.
    """
    econ = checkpointed(annual_econ, store, "work/annual_economy")
    writer = (
        arrivals.writeStream.foreachBatch(lambda batch, batch_id: update_fact(batch, batch_id, econ, store))
        .option("checkpointLocation", checkpoint_path)
        .queryName("fact_updates")
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()
