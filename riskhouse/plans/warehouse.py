"""Full warehouse rebuild, published only when its key checks pass.

1. Stage the current incident versions once; every dimension and the fact read that saved copy,
   pruned to their columns, instead of re-running the version shuffle.
2. Write the nine dimensions, the fact and the mart to new files.  Writing the date dimension
   evaluates every calendar date, so an impossible date fails the run here.
3. Check primary and foreign keys over the new files.  Violations are stored in full, fail the
   run, and leave the published tables as they were.
4. Publish all tables with one commit.

A stop at any point leaves the last published state; a restart rebuilds from the raw tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from riskhouse.operators import dimensions as dims
from riskhouse.operators import marts, quality, staging
from riskhouse.operators.fact import fact_attacks
from riskhouse.sources.tables import TableStore, remove_staged

DIMENSIONS = [
    "dim_country",
    "dim_attack",
    "dim_target",
    "dim_weapon",
    "dim_perpetrator",
    "dim_date",
    "dim_narrative",
    "dim_location",
    "dim_economy",
]
PUBLISHED = DIMENSIONS + ["fact_attacks", "mart_risk_analysis"]
STAGED_INCIDENTS = "staging/stg_attacks"
STAGED_INDEX = "staging/stg_economy"
RELATION_ORDER = ["stg_attacks", "stg_economy"] + PUBLISHED


PRIMARY_KEY_VIOLATIONS = "quality/primary_key_violations"
FOREIGN_KEY_VIOLATIONS = "quality/foreign_key_violations"

# Independent table writes submitted at once; Spark runs them as concurrent jobs.
CONCURRENT_WRITES = 4


class WarehouseCheckError(RuntimeError):
    """A rebuilt warehouse violates a primary or foreign key; the store has the full lists."""


def build_tables(stg: DataFrame, stg_econ: DataFrame) -> dict[str, DataFrame]:
    """The dimensions, fact and mart as lazy plans over one staged relation."""
    annual = staging.annual_economy(stg_econ)
    country = dims.dim_country(stg)
    tables = {
        "dim_country": country,
        "dim_attack": dims.dim_attack(stg),
        "dim_target": dims.dim_target(stg),
        "dim_weapon": dims.dim_weapon(stg),
        "dim_perpetrator": dims.dim_perpetrator(stg),
        "dim_date": dims.dim_date(stg),
        "dim_narrative": dims.dim_narrative(stg),
        "dim_location": dims.dim_location(stg),
        "dim_economy": dims.dim_economy(annual, country),
        "fact_attacks": fact_attacks(stg, annual),
    }
    tables["mart_risk_analysis"] = marts.mart_risk_analysis(marts.security_metrics(stg), annual)
    return tables


def refresh_warehouse(incidents: DataFrame, raw_index: DataFrame, store: TableStore, notes: dict | None = None) -> DataFrame:
    """Rebuild and publish the warehouse; return (relation, row_count) per relation.

    ``notes`` are committed with the tables, to say what they were built from.
    """
    staged: dict[str, dict] = {}
    published = False

    def stage(name: str, df: DataFrame) -> DataFrame:
        staged[name] = store.stage(df, name)
        return store.open(staged[name])

    try:
        stg = stage(STAGED_INCIDENTS, staging.stage_current(staging.newest_versions(incidents, store)))
        stg_econ = stage(STAGED_INDEX, staging.stg_economy(raw_index))
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            futures = {name: pool.submit(stage, name, df) for name, df in build_tables(stg, stg_econ).items()}
            built = {name: future.result() for name, future in futures.items()}
        check_keys({name: built[name] for name in quality.WAREHOUSE_PRIMARY_KEYS}, store)
        store.commit(dict(staged), notes)
        published = True
    finally:
        if not published:
            remove_staged(store.spark, staged.values())
    counted = {"stg_attacks": stg, "stg_economy": stg_econ, **built}
    rows = [(name, counted[name].count()) for name in RELATION_ORDER]
    return store.spark.createDataFrame(rows, "relation string, row_count bigint")


def check_keys(tables: dict[str, DataFrame], store: TableStore) -> None:
    """Store all key violations of these tables, and fail if there are any."""
    if quality.keys_hold(tables):
        return
    found = {
        PRIMARY_KEY_VIOLATIONS: store.stage(quality.primary_key_check(tables), PRIMARY_KEY_VIOLATIONS),
        FOREIGN_KEY_VIOLATIONS: store.stage(quality.foreign_key_check(tables), FOREIGN_KEY_VIOLATIONS),
    }
    counts = {name: store.open(entry).count() for name, entry in found.items()}
    if any(counts.values()):
        store.commit(found)
        raise WarehouseCheckError(f"nothing published; rows in {store.root}: {counts}")
    remove_staged(store.spark, found.values())


def published_tables(store: TableStore) -> dict[str, DataFrame]:
    """The published dimensions, fact and mart."""
    return {name: store.read(name) for name in PUBLISHED}


def register_views(store: TableStore) -> list[str]:
    """Register the published tables (and staging) as temporary views for ``spark.sql``."""
    names = []
    for name in PUBLISHED + [STAGED_INCIDENTS]:
        view = name.split("/")[-1]
        store.read(name).createOrReplaceTempView(view)
        names.append(view)
    return names


def dashboard_reports(store: TableStore) -> dict[str, DataFrame]:
    """The dashboard's reports over the last published refresh.

    They read the published staging and mart, so serving the reports never
    re-runs the version shuffle over the raw incidents.
    """
    from riskhouse.operators import reports

    stg = store.read(STAGED_INCIDENTS)
    mart = store.read("mart_risk_analysis")
    trend = reports.yearly_trend(stg)
    return {
        "yearly_trend": trend,
        "global_kpis": reports.global_kpis(trend),
        "recent_map_points": reports.recent_map_points(stg, month_prefilter=True),
        "latest_signals": reports.latest_signals(mart),
    }
