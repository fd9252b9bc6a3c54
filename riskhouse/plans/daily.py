"""The scheduled daily refresh: load, merge, rebuild, forecast, audit each step.

``load_incidents`` and ``load_price_index`` do not depend on each other; then
``merge_incidents``, ``build_warehouse`` and ``forecast_risk`` run in order.  A
task whose input task failed does not run.  After every task one run record is
appended to the audit log.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskhouse.plans.audit import audit_append
from riskhouse.plans.warehouse import STAGED_INCIDENTS, refresh_warehouse
from riskhouse.schemas import INCIDENTS, TASK_RUNS
from riskhouse.sources.tables import RawTables, TableStore

DAG_ID = "incident_refresh"


def run_daily_refresh(
    raw: RawTables,
    store: TableStore,
    steps: dict[str, Callable[[], object]] | None = None,
    run_date: dt.datetime | None = None,
    deployment: str = "default",
) -> DataFrame:
    """Run the refresh tasks in order; return (task_id, status) per task that ran."""
    from riskhouse import jobs
    from riskhouse.operators.marts import country_year_counts

    spark: SparkSession = raw.spark
    run_date = run_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, hour=0, minute=0, second=0, microsecond=0)
    state: dict[str, object] = {}

    def load_incidents():
        state["deliveries"] = jobs.load_deliveries(raw.incident_files, store)

    def load_price_index():
        state["index"] = jobs.load_price_index(raw.price_feed, store)

    def merge_incidents():
        # What earlier days stored stays, also when the files it came from are gone.
        known = raw.incidents.select(*INCIDENTS.names)
        if store.exists(jobs.MERGED_INCIDENTS_TABLE):
            known = known.unionByName(store.read(jobs.MERGED_INCIDENTS_TABLE))
        state["incidents"] = store.write(jobs.merge_incidents(known, state["deliveries"], store), jobs.MERGED_INCIDENTS_TABLE)

    def build_warehouse():
        refresh_warehouse(state["incidents"], state["index"], store).collect()

    def forecast_risk():
        counts = jobs.fc.spread_by_country(country_year_counts(store.read(STAGED_INCIDENTS)))
        jobs.forecast_from_series(counts, store)

    tasks = steps or {
        "load_incidents": load_incidents,
        "load_price_index": load_price_index,
        "merge_incidents": merge_incidents,
        "build_warehouse": build_warehouse,
        "forecast_risk": forecast_risk,
    }
    needs = {
        "merge_incidents": ["load_incidents"],
        "build_warehouse": ["merge_incidents", "load_price_index"],
        "forecast_risk": ["build_warehouse"],
    }
    status: dict[str, str] = {}
    for task_id, task in tasks.items():
        if any(status.get(dep) != "SUCCESS" for dep in needs.get(task_id, [])):
            continue
        started = time.monotonic()
        error = None
        try:
            task()
            status[task_id] = "SUCCESS"
        except Exception as err:  # recorded in the audit log; dependants are skipped
            status[task_id] = "FAILED"
            error = f"{type(err).__name__}: {err}"
        record = spark.createDataFrame(
            [(deployment, DAG_ID, task_id, status[task_id], run_date, time.monotonic() - started, 1, error)],
            TASK_RUNS,
        )
        audit_append(record, store)
    return spark.createDataFrame(list(status.items()), "task_id string, status string")
