"""Runnable queries: each takes a Spark session and the folder of raw input tables.

These are the entry points a scheduler or notebook calls.  Each reads the raw
tables it needs (``incidents``, ``incident_files``, ``price_feed``, ``task_runs``,
``risk_forecasts``) from ``source_dir`` and returns a lazy DataFrame; the few that
must also store tables write them under :meth:`TableStore.for_source`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskhouse.operators import dimensions as dims
from riskhouse.operators import features as feats
from riskhouse.operators import forecast as fc
from riskhouse.operators import incidents as inc
from riskhouse.operators import history, marts, places, quality, reports, staging
from riskhouse.operators import operations as ops
from riskhouse.operators.fact import fact_attacks as build_fact
from riskhouse.plans import snapshots as snap
from riskhouse.plans.audit import audit_append as append_audit
from riskhouse.plans.daily import run_daily_refresh
from riskhouse.plans.upserts import append_versions
from riskhouse.plans.warehouse import PUBLISHED, STAGED_INCIDENTS, dashboard_reports, refresh_warehouse
from riskhouse.schemas import INCIDENTS, PREDICTIONS
from riskhouse.sources import price_feed as feed
from riskhouse.sources.incident_files import incident_objects, parse_deliveries
from riskhouse.sources.tables import RawTables, TableStore, checkpointed, export_csv

def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


# ---- staging -----------------------------------------------------------------


def stg_attacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of each incident dated after 1900, renamed."""
    return staging.stg_attacks(_raw(spark, source_dir).incidents)


def raw_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest successful index fetch, flattened (not stored)."""
    return feed.flatten_latest(_raw(spark, source_dir).price_feed)


def stg_economy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index observations after 1970 with feed names aligned to incident names."""
    return staging.stg_economy(raw_index(spark, source_dir))


def annual_economy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean index per country and year."""
    return staging.annual_economy(stg_economy(spark, source_dir))


# ---- dimensions and fact -----------------------------------------------------


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_country(stg_attacks(spark, source_dir))


def dim_attack(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_attack(stg_attacks(spark, source_dir))


def dim_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_target(stg_attacks(spark, source_dir))


def dim_weapon(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_weapon(stg_attacks(spark, source_dir))


def dim_perpetrator(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_perpetrator(stg_attacks(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_date(stg_attacks(spark, source_dir))


def dim_narrative(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_narrative(stg_attacks(spark, source_dir))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_location(stg_attacks(spark, source_dir))


def dim_economy(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_economy(annual_economy(spark, source_dir), dim_country(spark, source_dir))


def fact_attacks(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_fact(stg_attacks(spark, source_dir), annual_economy(spark, source_dir))


def warehouse_tables(spark: SparkSession, source_dir: str, job: str = "warehouse_tables") -> dict[str, DataFrame]:
    """The nine dimensions and the fact over one saved copy of staging.

    Staging is computed once (one version shuffle) and every table reads the
    saved rows, pruned to its own columns.
    """
    stg = checkpointed(stg_attacks(spark, source_dir), _store(spark, source_dir, job), "work/stg_attacks")
    annual = annual_economy(spark, source_dir)
    country = dims.dim_country(stg)
    return {
        "dim_country": country,
        "dim_attack": dims.dim_attack(stg),
        "dim_target": dims.dim_target(stg),
        "dim_weapon": dims.dim_weapon(stg),
        "dim_perpetrator": dims.dim_perpetrator(stg),
        "dim_date": dims.dim_date(stg),
        "dim_narrative": dims.dim_narrative(stg),
        "dim_location": dims.dim_location(stg),
        "dim_economy": dims.dim_economy(annual, country),
        "fact_attacks": build_fact(stg, annual),
    }


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.primary_key_check(warehouse_tables(spark, source_dir, "primary_key_check"))


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_key_check(warehouse_tables(spark, source_dir, "foreign_key_check"))


QUARANTINE_TABLE = "quality/incident_quarantine"


def incident_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """List raw incident rows that break a rule, and store the list as the quarantine table."""
    store = _store(spark, source_dir, "incident_validation")
    return store.write(quality.incident_validation(_raw(spark, source_dir).incidents), QUARANTINE_TABLE)


# ---- marts -------------------------------------------------------------------


def economic_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.economic_metrics(annual_economy(spark, source_dir), dim_country(spark, source_dir))


def security_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.security_metrics(stg_attacks(spark, source_dir))


def mart_risk_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located incidents per country-year joined with the yearly index, labelled.

    The inner join with the located counts already keeps only countries that
    have incidents, so the index needs no separate restriction to incident
    countries (which would deduplicate the incidents a second time).
    """
    stg = stg_attacks(spark, source_dir)
    return marts.mart_risk_analysis(marts.security_metrics(stg), annual_economy(spark, source_dir))


def country_risk_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-country yearly incidents and deaths with year-over-year change and a rolling mean."""
    return marts.country_risk_trend(marts.security_metrics(stg_attacks(spark, source_dir)))


def region_year_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and year, how many country-years carry each investment signal."""
    return marts.region_year_signals(stg_attacks(spark, source_dir), annual_economy(spark, source_dir))


def country_year_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.country_year_counts(stg_attacks(spark, source_dir))


# ---- reports -----------------------------------------------------------------


def yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_trend(stg_attacks(spark, source_dir))


def global_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.global_kpis(reports.yearly_trend(stg_attacks(spark, source_dir)))


def recent_map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.recent_map_points(stg_attacks(spark, source_dir))


def latest_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.latest_signals(mart_risk_analysis(spark, source_dir))


def ranked_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ranked_predictions(_raw(spark, source_dir).risk_forecasts)


def top_risk_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_risk_countries(ranked_predictions(spark, source_dir))


def safest_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.safest_country(ranked_predictions(spark, source_dir))


def prediction_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.prediction_detail(_raw(spark, source_dir).risk_forecasts)


def model_scoreboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.model_scoreboard(_raw(spark, source_dir).risk_forecasts)


def model_win_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.model_win_share(_raw(spark, source_dir).risk_forecasts)


# ---- features ----------------------------------------------------------------


def history_gate(spark: SparkSession, source_dir: str, min_years: int = feats.FORECAST_MIN_YEARS) -> DataFrame:
    return feats.history_gate(country_year_counts(spark, source_dir), min_years)


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feats.lag_features(country_year_counts(spark, source_dir))


def rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feats.rolling_features(country_year_counts(spark, source_dir))


def year_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    return feats.year_scaled(country_year_counts(spark, source_dir))


def training_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return feats.training_frame(country_year_counts(spark, source_dir))


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = feats.modelling_frame(country_year_counts(spark, source_dir), feats.FORECAST_MIN_YEARS)
    return rows.select("country_name", "year", "is_train")


def next_year_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return feats.next_year_features(country_year_counts(spark, source_dir))


# ---- forecasting -------------------------------------------------------------



def _store(spark: SparkSession, source_dir: str, job: str) -> TableStore:
    """The storage area of one job over one input folder.

    Each job writes only its own area, so running one job never rewrites the
    files behind another job's result.
    """
    return TableStore.for_source(spark, source_dir, area=job)


def modelling_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-year counts, materialized once so the model jobs never rescan incidents.

    The saved series is spread by country over one wave of tasks, the layout the
    feature windows and the per-country fits both need.
    """
    counts = checkpointed(country_year_counts(spark, source_dir), _store(spark, source_dir, "modelling_series"), "work/country_year_counts")
    return fc.spread_by_country(counts)


def boosted_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    split = feats.modelling_frame(modelling_series(spark, source_dir), feats.FORECAST_MIN_YEARS)
    preds = fc.holdout_predictions(split, models=(reports.XGB,))
    return preds.select("country_name", "year", "actual", "predicted")


def forest_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    split = feats.modelling_frame(modelling_series(spark, source_dir), feats.FORECAST_MIN_YEARS)
    preds = fc.holdout_predictions(split, models=(reports.FOREST,))
    return preds.select("country_name", "year", "actual", "predicted")


def forecast_from_series(counts: DataFrame, store: TableStore, min_years: int = feats.FORECAST_MIN_YEARS) -> DataFrame:
    """Holdout both models, keep the better per country, refit it and forecast next year.

    Replaces the stored ``predictions`` table, unless no country is eligible, in
    which case the stored table is left as it was.
    """
    split = feats.modelling_frame(counts, min_years)
    holdout = checkpointed(fc.holdout_predictions(split), store, "work/holdout_predictions")
    winners = fc.select_winner(fc.holdout_accuracy(holdout))
    ahead = feats.next_year_features(counts, min_years)
    forecasts = fc.winner_forecasts(split, ahead, winners)
    published = checkpointed(fc.risk_predictions(winners, forecasts, ahead), store, "work/risk_predictions")
    if not published.isEmpty():
        return store.write(published, "predictions")
    return published


def risk_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_from_series(modelling_series(spark, source_dir), _store(spark, source_dir, "risk_forecast"))


def backtest_series(
    counts: DataFrame,
    store: TableStore,
    min_years: int = feats.FORECAST_MIN_YEARS,
    boosted: fc.BoostedSettings = fc.FORECAST_BOOSTED,
    forest: fc.ForestSettings = fc.FOREST_DEFAULT,
) -> DataFrame:
    """The forecast of every observed year that has ``min_years`` observed years before it.

    Each (country, year) replay holds only the rows before that year and goes through
    the forecast as a series of its own, so all replays are fitted side by side.
    """
    replays = fc.spread_by_country(checkpointed(fc.replay_series(counts, min_years), store, "work/replays"))
    split = feats.modelling_frame(replays, min_years)
    holdout = checkpointed(fc.holdout_predictions(split, boosted=boosted, forest=forest), store, "work/replay_holdouts")
    winners = fc.select_winner(fc.holdout_accuracy(holdout))
    ahead = feats.next_year_features(replays, min_years, "prediction_year")
    forecasts = checkpointed(fc.winner_forecasts(split, ahead, winners, boosted, forest), store, "work/replay_forecasts")
    return fc.forecast_errors(replays, winners, forecasts)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each past year's forecast from the years before it, against what was observed."""
    return backtest_series(modelling_series(spark, source_dir), _store(spark, source_dir, "forecast_backtest"))


def evaluate_series(
    counts: DataFrame,
    store: TableStore,
    report: str = "model_evaluation",
    frame: tuple[int, int] = feats.CURRENT_AND_TWO_BEFORE,
    min_years: int = feats.EVALUATION_MIN_YEARS,
) -> DataFrame:
    """Holdout MAE, RMSE and R-squared of both model families, averaged per model.

    Stores the per-country detail as table ``<report>_detail`` and exports the
    summary as CSV under ``reports/<report>_summary``.
    """
    split = feats.modelling_frame(counts, min_years, frame)
    preds = fc.holdout_predictions(split, boosted=fc.EVALUATION_BOOSTED)
    detail = store.write(fc.regression_metrics(preds), f"{report}_detail")
    summary = checkpointed(fc.evaluation_summary(detail), store, f"work/{report}_summary")
    export_csv(summary, store.path("reports", f"{report}_summary"))
    return summary


def model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluate_series(modelling_series(spark, source_dir), _store(spark, source_dir, "model_evaluation"))


def leak_free_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The evaluation with rolling features over the three previous years only."""
    return evaluate_series(
        modelling_series(spark, source_dir),
        _store(spark, source_dir, "leak_free_evaluation"),
        report="leak_free_evaluation",
        frame=feats.THREE_BEFORE,
    )


# ---- raw loads and incident analytics ----------------------------------------


DELIVERY_TABLE = "raw/incident_deliveries"
MERGED_INCIDENTS_TABLE = "raw/incidents"
RAW_INDEX_TABLE = "raw/property_index"
INDEX_EXPORT = "exports/property_index"


def load_deliveries(objects: DataFrame, store: TableStore) -> DataFrame:
    """Parse landed incident CSV objects and add them to the stored raw batch table.

    An object that is stored already, with its upload time, is not parsed again, so
    reloading never duplicates rows.  Returns the rows of the given objects.
    """
    same = [F.col("object_key") == F.col("source_key"), F.col("last_modified") == F.col("ingested_at")]
    new = objects
    if store.exists(DELIVERY_TABLE):
        stored = store.read(DELIVERY_TABLE).select("source_key", "ingested_at").distinct()
        new = objects.join(stored, same, "left_anti")
    added = store.append(parse_deliveries(new), DELIVERY_TABLE)
    asked = objects.select("object_key", "last_modified")
    return store.read(DELIVERY_TABLE).join(asked, same, "left_semi").select(*added.columns)


def incident_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_deliveries(_raw(spark, source_dir).incident_files, _store(spark, source_dir, "incident_file_load"))


def merge_incidents(incidents: DataFrame, deliveries: DataFrame, store: TableStore | None = None) -> DataFrame:
    """The newest version of each event over the raw table and parsed deliveries."""
    columns = [f.name for f in INCIDENTS.fields]
    both = incidents.select(*columns).unionByName(deliveries.select(*columns))
    return staging.newest_versions(both, store)


def incident_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the landed deliveries into the raw incident table (stored in the lake)."""
    raw = _raw(spark, source_dir)
    store = _store(spark, source_dir, "incident_upsert")
    merged = merge_incidents(raw.incidents, load_deliveries(raw.incident_files, store), store)
    return store.write(merged, MERGED_INCIDENTS_TABLE)


LOAD_RUNS = "load_runs"


def load_run(objects: DataFrame, run: str, store: TableStore) -> dict:
    """Merge one run's landed objects into the stored raw incidents; returns what it changed.

    The merged table and the run's record are committed together.  A run that is on record is
    not repeated, so a restart after a stop goes on where it stopped.
    """
    runs = store.note(LOAD_RUNS) or {}
    if run in runs:
        return runs[run]
    delivered = checkpointed(parse_deliveries(objects).select(*INCIDENTS.names), store, "work/delivered")
    merged = append_versions(store, MERGED_INCIDENTS_TABLE, delivered)
    replaced = merged.replaced.count()
    new = merged.arrived.count() - replaced
    record = {
        "files": incident_objects(objects).count(),
        "delivered_rows": delivered.count(),
        "new_events": new,
        "replaced_events": replaced,
        "stored_events": store.note("stored_events") + new,
    }
    notes = {LOAD_RUNS: runs | {run: record}, "stored_events": record["stored_events"]}
    store.commit({MERGED_INCIDENTS_TABLE: merged.table}, notes)
    return record


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed deliveries quarter by quarter, each on the table the last one stored, and publish."""
    raw, store = _raw(spark, source_dir), _store(spark, source_dir, "incremental_load")
    inputs = raw.changed_at("incidents", "incident_files")
    if store.note("load_inputs") != inputs:
        table = store.stage(staging.newest_versions(raw.incidents.select(*INCIDENTS.names), store), MERGED_INCIDENTS_TABLE)
        notes = {"load_inputs": inputs, LOAD_RUNS: {}, "stored_events": store.open(table).count()}
        store.commit({MERGED_INCIDENTS_TABLE: table}, notes)
    uploaded = F.concat_ws("-Q", F.year("last_modified").cast("string"), F.quarter("last_modified").cast("string"))
    files = raw.incident_files.withColumn("run", uploaded)
    quarters = sorted(r.run for r in incident_objects(files).select("run").distinct().collect())
    rows = [(q, *load_run(files.where(F.col("run") == q).drop("run"), q, store).values()) for q in quarters]
    refresh_warehouse(store.read(MERGED_INCIDENTS_TABLE), feed.flatten_latest(raw.price_feed), store)
    schema = "quarter string, files bigint, delivered_rows bigint, new_events bigint, replaced_events bigint, stored_events bigint"
    return spark.createDataFrame(rows, schema)


def load_price_index(price_feed: DataFrame, store: TableStore) -> DataFrame:
    """Replace the raw index table and its CSV export with the newest successful fetch."""
    if feed.latest_successful_fetch(price_feed).isEmpty():
        raise ValueError("the house-price feed has no successful fetch to load")
    stored = store.write(feed.flatten_latest(price_feed), RAW_INDEX_TABLE)
    export_csv(stored, store.path(INDEX_EXPORT))
    return stored


def price_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_price_index(_raw(spark, source_dir).price_feed, _store(spark, source_dir, "price_feed_load"))


def price_feed_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.fetch_revisions(_raw(spark, source_dir).price_feed)


def task_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.task_failure_summary(_raw(spark, source_dir).task_runs)


def task_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.task_duration_quantiles(_raw(spark, source_dir).task_runs)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.late_arrival_report(_raw(spark, source_dir).incidents)


def incident_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.incident_corrections(_raw(spark, source_dir).incidents)


def casualty_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.casualty_quantiles(stg_attacks(spark, source_dir))


def group_count_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.group_count_estimate(stg_attacks(spark, source_dir))


def country_name_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return inc.country_name_reconciliation(stg_attacks(spark, source_dir), stg_economy(spark, source_dir))


def signal_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which signal each country-year carried between which index fetches."""
    raw = _raw(spark, source_dir)
    return history.signal_history(raw.incidents, raw.price_feed)


# ---- places ------------------------------------------------------------------


LOCATION_PLACES_TABLE = "location_places"


def dim_place(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places with incidents; stores which place every location member belongs to."""
    gazetteer = _raw(spark, source_dir).gazetteer
    members = places.location_places(stg_attacks(spark, source_dir), gazetteer)
    stored = _store(spark, source_dir, "dim_place").write(members, LOCATION_PLACES_TABLE)
    return places.dim_place(stored, gazetteer)


def place_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents and deaths near every gazetteer place."""
    return places.place_exposure(stg_attacks(spark, source_dir), _raw(spark, source_dir).gazetteer)


# ---- plans -------------------------------------------------------------------


SNAPSHOT_TABLES = [
    "dim_country",
    "dim_date",
    "dim_location",
    "dim_attack",
    "dim_target",
    "dim_perpetrator",
    "dim_weapon",
    "dim_narrative",
    "dim_economy",
    "fact_attacks",
    "mart_risk_analysis",
    "predictions",
]
OBJECTS_TABLE = "raw/objects"


WAREHOUSE = "warehouse"  # the store that publishing, snapshots and restore share


def _publish(raw: RawTables, store: TableStore) -> DataFrame:
    notes = {"warehouse_inputs": raw.changed_at("incidents", "price_feed")}
    return refresh_warehouse(raw.incidents, feed.flatten_latest(raw.price_feed), store, notes)


def _published(raw: RawTables, store: TableStore) -> dict[str, DataFrame]:
    """The tables a snapshot saves: as published, or published now if the inputs have changed since."""
    if store.note("warehouse_inputs") != raw.changed_at("incidents", "price_feed"):
        _publish(raw, store)
    if store.note("predictions_input") != raw.changed_at("risk_forecasts"):
        predictions = store.stage(raw.risk_forecasts, "predictions")
        store.commit({"predictions": predictions}, {"predictions_input": raw.changed_at("risk_forecasts")})
    return {name: store.read_or_empty(name, PREDICTIONS) for name in SNAPSHOT_TABLES}


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the warehouse from the raw incidents and the newest index fetch."""
    return _publish(_raw(spark, source_dir), _store(spark, source_dir, WAREHOUSE))


def table_snapshot(spark: SparkSession, source_dir: str, ds: str | None = None) -> DataFrame:
    """Save the published warehouse and the predictions under snapshot ``ds`` (default: today, UTC)."""
    raw, store = _raw(spark, source_dir), _store(spark, source_dir, WAREHOUSE)
    return snap.table_snapshot(_published(raw, store), store.path("snapshots"), ds or snap.today(), store)


def raw_snapshot(spark: SparkSession, source_dir: str, ds: str | None = None) -> DataFrame:
    """Archive the landed objects under snapshot ``ds`` (default: today, UTC)."""
    store = _store(spark, source_dir, WAREHOUSE)
    return snap.raw_snapshot(_raw(spark, source_dir).incident_files, store.path("snapshots"), ds or snap.today())


def snapshot_restore(spark: SparkSession, source_dir: str, ds: str | None = None) -> DataFrame:
    """Restore snapshot ``ds``; by default, one taken now of the published warehouse and the landed objects."""
    store = _store(spark, source_dir, WAREHOUSE)
    root = store.path("snapshots")
    if ds is None:
        ds = snap.today()
        table_snapshot(spark, source_dir, ds)
        raw_snapshot(spark, source_dir, ds)
    return snap.snapshot_restore(spark, root, ds, SNAPSHOT_TABLES, store, OBJECTS_TABLE, overwrite=True)


def refresh_dashboard(incidents: DataFrame, raw_index: DataFrame, store: TableStore) -> DataFrame:
    """Publish the warehouse and a forecast, then store the reports made from them.

    Returns (report, row_count).  Without an eligible country the forecast reports show the
    predictions published earlier.  The win share is stored but not listed: its length
    depends on the fitted models.
    """
    spark = store.spark
    refresh_warehouse(incidents, raw_index, store)
    counts = checkpointed(marts.country_year_counts(store.read(STAGED_INCIDENTS)), store, "work/country_year_counts")
    forecast_from_series(fc.spread_by_country(counts), store)
    predictions = store.read_or_empty("predictions", PREDICTIONS)
    ranked = reports.ranked_predictions(predictions)
    made = dashboard_reports(store) | {
        "ranked_predictions": ranked,
        "top_risk_countries": reports.top_risk_countries(ranked),
        "safest_country": reports.safest_country(ranked),
        "prediction_detail": reports.prediction_detail(predictions),
        "model_scoreboard": reports.model_scoreboard(predictions),
    }
    rows = [(name, store.write(report, f"reports/{name}").count()) for name, report in made.items()]
    store.write(reports.model_win_share(predictions), "reports/model_win_share")
    return spark.createDataFrame(rows, "report string, row_count bigint")


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return refresh_dashboard(raw.incidents, feed.flatten_latest(raw.price_feed), _store(spark, source_dir, "dashboard_refresh"))


def snapshot_rollback(spark: SparkSession, source_dir: str, older: str | None = None, newer: str | None = None) -> DataFrame:
    """Publish and save the warehouse, publish and save it with the deliveries merged in, then roll back.

    The snapshots are dated ``older`` and ``newer`` (default: yesterday and today, UTC).  Returns the
    rows of each table at both, and those live after the older one was restored.
    """
    raw, store = _raw(spark, source_dir), _store(spark, source_dir, "snapshot_rollback")
    older, newer, root = older or snap.today(days_ago=1), newer or snap.today(), store.path("snapshots")
    index = feed.flatten_latest(raw.price_feed)
    names = [*(name for name in SNAPSHOT_TABLES if name != "predictions"), "risk_forecasts"]
    store.write(raw.risk_forecasts, "risk_forecasts")

    def publish_and_save(incidents: DataFrame, ds: str) -> dict[str, int]:
        refresh_warehouse(incidents, index, store)
        saved = snap.table_snapshot({name: store.read(name) for name in names}, root, ds, store).collect()
        failed = [row.table_name for row in saved if row.status == "failed"]
        if failed:
            raise RuntimeError(f"snapshot {ds} lacks {failed}; nothing was rolled back")
        return {row.table_name: row.row_count for row in saved}

    before = publish_and_save(raw.incidents, older)
    after = publish_and_save(merge_incidents(raw.incidents, load_deliveries(raw.incident_files, store), store), newer)
    snap.snapshot_restore(spark, root, older, names, store, OBJECTS_TABLE, overwrite=True)
    rows = [(name, before[name], after[name], store.read(name).count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, older_rows bigint, newer_rows bigint, live_rows bigint")


def audit_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every task run record to the audit log; return the appended rows."""
    return append_audit(_raw(spark, source_dir).task_runs, _store(spark, source_dir, "audit_append")).rows


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_daily_refresh(_raw(spark, source_dir), _store(spark, source_dir, "daily_refresh"))
