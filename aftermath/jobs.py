"""One entry point per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw tables as ``<name>.parquet``.  The
functions return DataFrames; nothing that grows with the data is collected to
the driver.  Tables that several steps or jobs read are written to the shared
folder while a job is put together: jobs derived from the fact table, for
example, share one copy of it per application (:func:`aftermath.session.stage`).
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.operators import profiling
from aftermath.operators.treeshap import read_forest
from aftermath.plans import attribution, category_effects as effects, cleaning, disaster_costs, exploration, history_spans, ingestion, modeling, outlook, pipeline, precedents, ranges
from aftermath.plans import project_amounts, refresh, reports, trials, updates, validation
from aftermath.session import input_fingerprint, prepare, required_shared_dir, stage, written
from aftermath.sources import api_journal, typed
from aftermath.sources import csv as csv_io
from aftermath.sources.published import publish, read_published
from aftermath.sources.raw import read_raw


def _raw(spark: SparkSession, d: str, name: str) -> DataFrame:
    prepare(spark)
    return read_raw(spark, d, name)


def _decl(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d, "declarations")


def _summ(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d, "disaster_summaries")


def _pa(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d, "public_assistance")


# -- typed views --------------------------------------------------------------

def typed_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declarations read with a declared schema; bad dates become nulls."""
    return typed.typed_declarations(_decl(spark, tables_dir))


def typed_disaster_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding summaries with amounts parsed to doubles."""
    return typed.typed_disaster_summaries(_summ(spark, tables_dir))


def typed_public_assistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funded projects with amounts and declaration dates parsed."""
    return typed.typed_public_assistance(_pa(spark, tables_dir))


# -- cleaning -------------------------------------------------------------------

def declaration_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, duration, lag and open flag per declaration row."""
    return cleaning.declaration_features(typed_declarations(spark, tables_dir))


def recovery_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost targets, logs and missing flags per funding summary row."""
    return cleaning.recovery_targets(typed_disaster_summaries(spark, tables_dir))


def state_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration rows per state over all years."""
    return cleaning.state_frequency(_decl(spark, tables_dir))


def project_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-disaster project count and obligated-amount statistics."""
    return cleaning.project_rollup(typed_public_assistance(spark, tables_dir))


def project_size_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-disaster large and small project counts and share."""
    return cleaning.project_size_counts(_pa(spark, tables_dir))


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table, written once per application and read back."""
    plan = cleaning.build_fact_table(
        typed_declarations(spark, tables_dir),
        typed_disaster_summaries(spark, tables_dir),
        typed_public_assistance(spark, tables_dir),
        raw_declarations=_decl(spark, tables_dir),
    )
    return stage(spark, plan, "fact_table", input_fingerprint(spark, tables_dir))


def build_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 36-column fact table of declarations, summaries and projects."""
    return fact_table(spark, tables_dir)


def feature_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine predictors and the log total-cost label per fact row."""
    return cleaning.feature_label_table(fact_table(spark, tables_dir))


# -- exploration ----------------------------------------------------------------

def incident_group_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each incident type in the declarations with its exploration group and row count."""
    return exploration.incident_group_map(_decl(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per incident type, incident group, state and declaration type, ranked."""
    return exploration.category_counts(fact_table(spark, tables_dir))


def median_cost_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident types ranked by median total recovery cost over fact rows."""
    return exploration.median_cost_by_type(fact_table(spark, tables_dir))


def approx_median_cost_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median total cost per incident type within a 1% rank error."""
    return exploration.approx_median_cost_by_type(fact_table(spark, tables_dir))


def top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten states with the most fact rows."""
    return exploration.top_states(fact_table(spark, tables_dir))


def top_state_mean_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total cost of the ten most frequent states, with both rankings."""
    return exploration.top_state_mean_cost(fact_table(spark, tables_dir))


def yearly_mean_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and mean total cost per declaration year."""
    return exploration.yearly_mean_cost(fact_table(spark, tables_dir))


def year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last declaration year of the fact table."""
    return exploration.year_range(fact_table(spark, tables_dir))


def latest_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recently declared fact rows."""
    return exploration.latest_declarations(fact_table(spark, tables_dir))


def costliest_disasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disaster once, ranked by total recovery cost."""
    return exploration.costliest_disasters(fact_table(spark, tables_dir))


def cost_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 99th percentile of total cost over fact rows: the extreme-event threshold."""
    return exploration.cost_p99(fact_table(spark, tables_dir))


def cost_p99_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 99th percentile of total cost within a 0.1% rank error."""
    return exploration.cost_p99_approx(fact_table(spark, tables_dir))


def extreme_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows strictly above the 99th-percentile total cost."""
    return exploration.extreme_events(fact_table(spark, tables_dir))


def extremes_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme-cost fact rows per incident group."""
    return exploration.extremes_by_group(fact_table(spark, tables_dir))


def extremes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme-cost fact rows and disasters per declaration year."""
    return exploration.extremes_by_year(fact_table(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of log total cost by group, month, declaration type and extreme flag."""
    return exploration.box_stats(fact_table(spark, tables_dir))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures from approximate quartiles (1% rank error), whiskers exact."""
    return exploration.approx_box_stats(fact_table(spark, tables_dir))


def target_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins for each of the four cost targets, empty bins kept."""
    return exploration.target_histograms(fact_table(spark, tables_dir))


def pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of project count and incident duration with log total cost."""
    return exploration.pair_correlation(fact_table(spark, tables_dir))


# -- validation -------------------------------------------------------------------

def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"declarations": _decl(spark, tables_dir), "disaster_summaries": _summ(spark, tables_dir), "public_assistance": _pa(spark, tables_dir)}


def _work_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A folder for a job's written outputs inside the shared staging area."""
    prepare(spark)
    root = required_shared_dir(spark)
    digest = hashlib.sha1(input_fingerprint(spark, tables_dir).encode()).hexdigest()[:16]
    return f"{root}/aftermath-{spark.sparkContext.applicationId}/{name}-{digest}"


def raw_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unreadable values per column of the three raw tables."""
    return validation.raw_validation_report(_raw_tables(spark, tables_dir))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined rows, return one row per unreadable value."""
    tables = _raw_tables(spark, tables_dir)
    out = _work_dir(spark, "quarantine", tables_dir)
    validation.write_quarantine(tables, out)
    return spark.read.parquet(f"{out}/quarantine/reasons")


def duplicate_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate rows and distinct disasters per raw table."""
    return validation.duplicate_row_counts(_raw_tables(spark, tables_dir))


def declarations_since_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed declaration rows declared on or after 2010-01-01 UTC."""
    return reports.declarations_since(typed_declarations(spark, tables_dir))


def label_filter_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the fact-table joins lose: unlabelled declarations and orphan summaries and projects."""
    return validation.label_filter_losses(
        _decl(spark, tables_dir), _summ(spark, tables_dir), _pa(spark, tables_dir), fact_table(spark, tables_dir)
    )


def distinct_disasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct disaster numbers of the declarations."""
    return validation.distinct_disasters(_decl(spark, tables_dir))


def declared_disaster_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows whose disaster has a declaration row."""
    return validation.declared_disaster_summaries(_summ(spark, tables_dir), _decl(spark, tables_dir))


def ihp_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individual-assistance totals beside housing plus other-needs parts."""
    return validation.ihp_components(typed_disaster_summaries(spark, tables_dir))


def pa_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary public-assistance amount beside the project obligations, with mismatch flags."""
    return validation.pa_reconciliation(typed_disaster_summaries(spark, tables_dir), typed_public_assistance(spark, tables_dir))


# -- reports --------------------------------------------------------------------------

def disaster_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects of the disaster with the most project rows, as stored."""
    return reports.disaster_projects(_pa(spark, tables_dir))


def large_project_disasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disasters whose countable projects are mostly large."""
    return reports.large_project_disasters(_pa(spark, tables_dir))


def missing_label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose log total-cost label is undefined."""
    return reports.missing_label_rows(fact_table(spark, tables_dir))


def obligated_by_disaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total obligated project amount per disaster, ranked."""
    return reports.obligated_by_disaster(typed_public_assistance(spark, tables_dir))


def zero_obligation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project rows whose amount is exactly zero, and all project rows."""
    return reports.zero_obligation_count(typed_public_assistance(spark, tables_dir))


def disaster_cost_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per labelled disaster: areas, states, first declaration, costs, projects."""
    return reports.disaster_cost_profile(fact_table(spark, tables_dir))


def incident_group_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, disasters, mean and median cost and extreme rows per incident group."""
    return reports.incident_group_cost_summary(fact_table(spark, tables_dir))


def state_year_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows, disasters and mean cost per state and declaration year."""
    return reports.state_year_cost(fact_table(spark, tables_dir))


def declaration_type_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost by declaration type: rows, mean, median and mean log cost."""
    return reports.declaration_type_cost_summary(fact_table(spark, tables_dir))


def state_project_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects, disasters and obligated funding per state code."""
    return reports.state_project_funding(typed_public_assistance(spark, tables_dir))


def project_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Obligated amounts by project size class."""
    return reports.project_size_distribution(typed_public_assistance(spark, tables_dir))


def monthly_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declaration rows, disasters and open incidents per calendar month."""
    return reports.monthly_declarations(typed_declarations(spark, tables_dir))


# -- profiling -------------------------------------------------------------------------

def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-column model table derived from the staged fact table."""
    return cleaning.model_data(fact_table(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw tables, the fact table and the model table."""
    tables = _raw_tables(spark, tables_dir)
    tables["fact_table"] = fact_table(spark, tables_dir)
    tables["model_data"] = model_table(spark, tables_dir)
    return profiling.table_shape(tables)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per fact-table column."""
    return profiling.null_counts(fact_table(spark, tables_dir))


def null_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing share per model-table column, most missing first."""
    return profiling.null_ratios(model_table(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, position, type and non-null count of every fact-table column."""
    return profiling.column_profile(fact_table(spark, tables_dir))


# -- command-line jobs and exchange ------------------------------------------------------

def build_model_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the model-data job on the folder; returns the 13-column table."""
    out = _work_dir(spark, "model_data", tables_dir) + "/model_data.csv"
    return pipeline.run_model_data_job(spark, out, input_dir=tables_dir).model_data


def fact_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table as headed CSV and read it back with its schema."""
    fact = fact_table(spark, tables_dir)
    out = _work_dir(spark, "fact_csv", tables_dir)
    csv_io.write_csv(fact, out)
    return csv_io.read_typed_csv(spark, out, fact.schema)


# -- ingestion ------------------------------------------------------------------------------

def _pages(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d, "api_pages")


def page_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested page's fetch outcome under the retry policy, with its backoff."""
    return ingestion.page_fetch_outcomes(_pages(spark, tables_dir))


def _unwrapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages' outcomes and record texts, parsed once for all jobs that read records."""
    return stage(spark, ingestion.unwrap_pages(_pages(spark, tables_dir)), "unwrapped_pages", input_fingerprint(spark, tables_dir))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every scanned page, with whether the run completed."""
    return ingestion.page_records(_unwrapped(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scan run: requests, pages, records, completeness, stop offset and backoff."""
    return ingestion.run_summary(_unwrapped(spark, tables_dir))


def _landed(spark: SparkSession, tables_dir: str, dataset: str, records: DataFrame) -> DataFrame:
    """Replace the dataset's landed table and return what it holds."""
    root = _work_dir(spark, "landed", tables_dir)
    publish(spark, root, {dataset: records})
    return read_published(spark, root, dataset, records.columns)


def ingest_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land declaration records of completed runs since 2010 as a seven-column text table; returns its rows."""
    return _landed(spark, tables_dir, "declarations", ingestion.ingest_declarations(_unwrapped(spark, tables_dir)))


def ingest_public_assistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land project records of completed runs declared since 2010 as a six-column text table; returns its rows."""
    return _landed(spark, tables_dir, "public_assistance", ingestion.ingest_public_assistance(_unwrapped(spark, tables_dir)))


def ingest_disaster_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land summary records of completed runs for disasters declared since 2010; returns their rows."""
    records = ingestion.ingest_disaster_summaries(_unwrapped(spark, tables_dir), _decl(spark, tables_dir))
    return _landed(spark, tables_dir, "disaster_summaries", records)


def ingest_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all three datasets into the staging area and report rows written."""
    landing = _work_dir(spark, "landed", tables_dir)
    return ingestion.ingest_all_datasets(_unwrapped(spark, tables_dir), _decl(spark, tables_dir), landing)


def land_api_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the API once, keep every response as received and land the three datasets from the kept copy.

    The recorded responses stand for the API.  Returns one row per request made.
    """
    recorded = _pages(spark, tables_dir)
    runs = recorded.groupBy("run_id").agg(F.min("dataset").alias("dataset"))
    answered = api_journal.scan(runs, _work_dir(spark, "api_scan", tables_dir), api_journal.recorded_answers(recorded))
    unwrapped = stage(spark, ingestion.unwrap_pages(answered), "unwrapped_scan", input_fingerprint(spark, tables_dir))
    ingestion.ingest_all_datasets(unwrapped, _decl(spark, tables_dir), _work_dir(spark, "landed_scan", tables_dir))
    return answered


def refresh_model_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the API, land its datasets and build the model table from them, in one run and from nothing else."""
    recorded = _pages(spark, tables_dir)
    runs = recorded.groupBy("run_id").agg(F.min("dataset").alias("dataset"))
    answered = api_journal.scan(runs, _work_dir(spark, "api_scan", tables_dir), api_journal.recorded_answers(recorded))
    return refresh.refresh_model_data(answered, _work_dir(spark, "refreshed", tables_dir))


# -- modelling ----------------------------------------------------------------------------

_MODELS: dict[tuple[str, str], dict] = {}
_BUNDLE_LOCK = threading.Lock()
_FIT_LOCKS: dict[tuple[int, str], threading.Lock] = {}


def _bundle(spark: SparkSession, tables_dir: str) -> dict:
    """Design, split table and fitted models, shared by the modelling jobs of one application."""
    key = (spark.sparkContext.applicationId, input_fingerprint(spark, tables_dir))
    with _BUNDLE_LOCK:
        return _MODELS.get(key) or _new_bundle(spark, tables_dir, key)


def _new_bundle(spark: SparkSession, tables_dir: str, key: tuple[str, str]) -> dict:
    fact = fact_table(spark, tables_dir)
    design = modeling.learn_design(fact)
    split = stage(spark, modeling.train_test_split(cleaning.feature_label_table(fact)), "split", key[1])
    bundle = {"design": design, "split": split, "reduced_design": design.without("declarationType")}
    _MODELS[key] = bundle
    return bundle


def _encoded(bundle: dict, design=None) -> tuple[DataFrame, DataFrame]:
    enc = modeling.encode(bundle["split"], design or bundle["design"])
    return enc.where("split = 'train'"), enc.where("split = 'test'")


def _training_rows(bundle: dict, design) -> DataFrame:
    """The encoded training rows; equal ones are counted in ``n`` first, as encoding takes far longer than counting."""
    rows = bundle["split"].where("split = 'train'").groupBy(*cleaning.PREDICTORS, "label").agg(F.count("*").alias("n"))
    return modeling.encode(rows, design)


def _fitted(spark: SparkSession, tables_dir: str, name: str):
    bundle = _bundle(spark, tables_dir)
    with _BUNDLE_LOCK:
        lock = _FIT_LOCKS.setdefault((id(bundle), name), threading.Lock())
    with lock:
        return _fit_once(spark, tables_dir, bundle, name)


def _fit_once(spark: SparkSession, tables_dir: str, bundle: dict, name: str):
    if name not in bundle:
        if name == "linear":
            bundle[name] = modeling.fit_linear(_training_rows(bundle, bundle["design"]))
        elif name == "forest":
            bundle[name] = _saved(spark, tables_dir, "forest", modeling.fit_forest(_training_rows(bundle, bundle["design"])))
        else:
            reduced = bundle["design"].without("declarationType")
            bundle[name] = _saved(spark, tables_dir, "forest_without_declaration_type", modeling.fit_forest(_training_rows(bundle, reduced)))
    return bundle[name]


def _prefit(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> None:
    """Fit the missing models among ``names`` concurrently.

    Each fit is a sequence of small distributed stages with driver work in
    between; running two fits from two threads keeps the executors busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    bundle = _bundle(spark, tables_dir)
    missing = [n for n in names if n not in bundle]
    if len(missing) < 2:
        for n in missing:
            _fitted(spark, tables_dir, n)
        return
    with ThreadPoolExecutor(len(missing)) as pool:
        for future in [pool.submit(_fitted, spark, tables_dir, n) for n in missing]:
            future.result()


def _saved(spark: SparkSession, tables_dir: str, name: str, model):
    """Keep a fitted model in the shared folder for later jobs, with the names of its features."""
    path = _work_dir(spark, f"model_{name}", tables_dir)
    model.write().overwrite().save(path)
    features = [(k, f) for k, f in enumerate(_design_for(_bundle(spark, tables_dir), name).names)]
    spark.createDataFrame(features, "position int, feature string").coalesce(1).write.mode("overwrite").parquet(f"{path}-features")
    return model


def _feature_names(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    rows = spark.read.parquet(_work_dir(spark, f"model_{name}", tables_dir) + "-features").orderBy("position").collect()
    return [r["feature"] for r in rows]


def _design_for(bundle: dict, name: str):
    return bundle["reduced_design"] if name == "forest_without_declaration_type" else bundle["design"]


def _scores(spark: SparkSession, tables_dir: str, name: str, rows: str = "test") -> DataFrame:
    bundle = _bundle(spark, tables_dir)
    model = _fitted(spark, tables_dir, name)
    train, test = _encoded(bundle, _design_for(bundle, name))
    return model.transform(test if rows == "test" else train)


def indicator_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator columns of the categorical predictors, first level dropped."""
    return modeling.indicator_vocabulary(fact_table(spark, tables_dir))


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric design columns and the zero-filled label for every model row."""
    bundle = _bundle(spark, tables_dir)
    return modeling.design_matrix(cleaning.feature_label_table(fact_table(spark, tables_dir)), bundle["design"])


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows with a seeded, partition-independent 80/20 split."""
    return _bundle(spark, tables_dir)["split"]


def disaster_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 80/20 split of disasters, keeping each disaster on one side."""
    return modeling.disaster_split(fact_table(spark, tables_dir))


def _split_counts(bundle: dict) -> DataFrame:
    return bundle["split"].agg(
        F.count_if(F.col("split") == "train").cast("bigint").alias("n_train"),
        F.count_if(F.col("split") == "test").cast("bigint").alias("n_test"),
    )


def _train_test_metrics(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Train and test metrics of one model from a single scoring pass over the split table."""
    bundle = _bundle(spark, tables_dir)
    model = _fitted(spark, tables_dir, name)
    scored = model.transform(modeling.encode(bundle["split"], _design_for(bundle, name)))
    m = modeling.regression_metrics(scored, by="split")
    return m.agg(
        F.max(F.when(F.col("split") == "train", F.col("n"))).cast("bigint").alias("n_train"),
        F.max(F.when(F.col("split") == "train", F.col("rmse"))).alias("train_rmse"),
        F.max(F.when(F.col("split") == "test", F.col("rmse"))).alias("test_rmse"),
        F.max(F.when(F.col("split") == "test", F.col("r2"))).alias("test_r2"),
    )


def linear_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit on the training rows, with train and test errors."""
    bundle = _bundle(spark, tables_dir)
    m = _train_test_metrics(spark, tables_dir, "linear")
    return m.select(
        F.lit(len(bundle["design"].names)).cast("int").alias("n_features"), "n_train", "train_rmse", "test_rmse", "test_r2"
    )


def forest_cost_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100-tree forest's settings with train and test errors."""
    m = _train_test_metrics(spark, tables_dir, "forest")
    return m.select(
        F.lit(modeling.FOREST_PARAMS["numTrees"]).cast("int").alias("n_trees"),
        F.lit(modeling.FOREST_PARAMS["maxDepth"]).cast("int").alias("max_depth"),
        "n_train",
        "train_rmse",
        "test_rmse",
        "test_r2",
    )


def train_cost_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model, forest and forest without declaration type on one split."""
    bundle = _bundle(spark, tables_dir)
    _prefit(spark, tables_dir, ("linear", "forest", "forest_without_declaration_type"))
    counts = _split_counts(bundle)
    parts = []
    for name in ("linear", "forest", "forest_without_declaration_type"):
        m = modeling.regression_metrics(_scores(spark, tables_dir, name, "test"))
        parts.append(m.select(F.lit(name).alias("model"), "rmse", "r2"))
    metrics = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return metrics.select(
        "model",
        counts.select("n_train").scalar().alias("n_train"),
        counts.select("n_test").scalar().alias("n_test"),
        "rmse",
        "r2",
    )


def declaration_type_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest against a refit without declaration-type indicators, on the same split."""
    bundle = _bundle(spark, tables_dir)
    _prefit(spark, tables_dir, ("forest", "forest_without_declaration_type"))
    parts = []
    for variant, name in (("full", "forest"), ("without_declaration_type", "forest_without_declaration_type")):
        m = modeling.regression_metrics(_scores(spark, tables_dir, name, "test"))
        n_features = len(_design_for(bundle, name).names)
        parts.append(m.select(
            F.lit(variant).alias("variant"),
            F.lit(n_features).cast("int").alias("n_features"),
            F.col("n").cast("bigint").alias("n_test"),
            F.col("rmse").alias("test_rmse"),
            F.col("r2").alias("test_r2"),
        ))
    return parts[0].unionByName(parts[1])


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's impurity importances by design column, ranked."""
    bundle = _bundle(spark, tables_dir)
    return modeling.importances(spark, _fitted(spark, tables_dir, "forest"), bundle["design"])


def model_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual minus predicted log cost of every test row for both models."""
    parts = []
    for name in ("linear", "forest"):
        scored = _scores(spark, tables_dir, name, "test")
        parts.append(scored.select(
            F.lit(name).alias("model"),
            F.col("y").alias("actual"),
            F.col("prediction").alias("predicted"),
            (F.col("y") - F.col("prediction")).alias("residual"),
        ))
    return parts[0].unionByName(parts[1])


def _linear_coefficients(spark: SparkSession, tables_dir: str) -> tuple[float, dict[str, float]]:
    bundle = _bundle(spark, tables_dir)
    model = _fitted(spark, tables_dir, "linear")
    return float(model.intercept), dict(zip(bundle["design"].names, [float(c) for c in model.coefficients]))


def linear_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every model row with the fitted linear coefficients."""
    intercept, weights = _linear_coefficients(spark, tables_dir)
    table = cleaning.feature_label_table(fact_table(spark, tables_dir))
    return modeling.linear_scoring(table, _bundle(spark, tables_dir)["design"], intercept, weights)


def scoring_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the fitted linear coefficients over all model rows."""
    intercept, weights = _linear_coefficients(spark, tables_dir)
    table = cleaning.feature_label_table(fact_table(spark, tables_dir))
    return modeling.scoring_metrics(table, _bundle(spark, tables_dir)["design"], intercept, weights)


def forest_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest predictions (log scale and dollars) for every fact row."""
    bundle = _bundle(spark, tables_dir)
    model = _fitted(spark, tables_dir, "forest")
    table = cleaning.feature_label_table(fact_table(spark, tables_dir))
    scored = model.transform(modeling.encode(table, bundle["design"]))
    return scored.select(
        *table.columns,
        F.col("prediction"),
        (F.exp(F.col("prediction")) - 1).alias("predicted_cost"),
    )


# -- streaming ----------------------------------------------------------------------------

def stream_project_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming rollup over the project table and return its final state."""
    from aftermath.streaming import project_rollup as stream

    work = _work_dir(spark, "stream_project_rollup", tables_dir)
    return stream.run_to_completion(spark, f"{tables_dir.rstrip('/')}/public_assistance.parquet*", work)


def stream_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming page ingestion over the recorded responses; return emitted records."""
    from aftermath.streaming import page_records as stream

    work = _work_dir(spark, "stream_page_records", tables_dir)
    return stream.run_to_completion(spark, f"{tables_dir.rstrip('/')}/api_pages.parquet*", work)


# -- attribution ------------------------------------------------------------------------------

def _attributions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Model rows, their distinct predictor tuples, and the attributions of these."""
    bundle = _bundle(spark, tables_dir)
    if "attributions" not in bundle:
        _fitted(spark, tables_dir, "forest")
        trees = read_forest(spark, _work_dir(spark, "model_forest", tables_dir))
        key = input_fingerprint(spark, tables_dir)
        rows = bundle["split"].select(*cleaning.PREDICTORS).withColumn("row_id", F.monotonically_increasing_id())
        rows = stage(spark, rows, "attribution_rows", key)
        vectors = rows.groupBy(*cleaning.PREDICTORS).agg(F.count("*").alias("rows")).withColumn("_vec", F.monotonically_increasing_id())
        vectors = stage(spark, vectors, "attribution_vectors", key)
        per_vector = attribution.vector_attributions(spark, trees, _feature_names(spark, tables_dir, "forest"), bundle["design"], vectors)
        bundle["attribution_rows"], bundle["attribution_vectors"] = rows, vectors
        bundle["attributions"] = stage(spark, per_vector, "attributions", key)
    return bundle


def tree_shap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path-dependent Shapley attributions of the forest for every model row."""
    found = _attributions(spark, tables_dir)
    long = attribution.row_attributions(found["attribution_rows"], found["attribution_vectors"], found["attributions"])
    return long.select("row_id", "feature", "shap_value", "prediction", "base_value")


def shap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution, with direction of effect."""
    found = _attributions(spark, tables_dir)
    return attribution.shap_summary(found["attributions"], found["attribution_vectors"])


def exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration figures over the fact table as one long table."""
    return exploration.exploration_report(fact_table(spark, tables_dir))


def pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-dimensional bin counts behind the project-count and duration scatter plots."""
    return exploration.pair_density(fact_table(spark, tables_dir))


def project_size_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly project counts by size class, the large-project share and obligated amounts."""
    return reports.project_size_trend(typed_public_assistance(spark, tables_dir))


def attribution_by_incident_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features drive the forest's predictions within each incident group."""
    found = _attributions(spark, tables_dir)
    return attribution.attribution_by_incident_group(found["attributions"], found["attribution_vectors"])


def state_cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's mean cost beside the mean its incident mix would predict."""
    return reports.state_cost_outliers(fact_table(spark, tables_dir))


# -- trials of the cost forest ------------------------------------------------------------------

def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the disasters of earlier years would have predicted each later year's costs."""
    return trials.yearly_backtest(fact_table(spark, tables_dir), typed_declarations(spark, tables_dir))


def _disaster_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Encoded fact rows (``key, features, y``) of the training and of the test disasters; equal ones are counted in ``n``."""
    fact = fact_table(spark, tables_dir)
    rows = fact.select(F.col("disasterNumber").alias("key"), *cleaning.PREDICTORS, F.col(cleaning.LABEL).alias("label"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    sides = modeling.disaster_split(fact).select(F.col("disasterNumber").alias("key"), "split")
    # Encoded rows take a hundred times the room, so they are neither shuffled nor stored.
    split = stage(spark, rows.join(sides, "key"), "disaster_rows", input_fingerprint(spark, tables_dir))
    encoded = modeling.encode(split, _bundle(spark, tables_dir)["design"]).select("key", "features", "y", "n", "split")
    return encoded.where("split = 'train'").drop("split"), encoded.where("split = 'test'").drop("split")


def tune_cost_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost forest's depth and feature share, chosen by cross-validation over disasters; the refitted forest is saved."""
    return trials.tune_forest(*_disaster_rows(spark, tables_dir), _work_dir(spark, "model_tuned_forest", tables_dir))


def forecast_cost_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts with ranges for disasters that the model never saw: those kept for tests and those without funding yet.

    The fitted forest and the error limits are saved for later forecasts.
    """
    train, test = _disaster_rows(spark, tables_dir)
    folder, declared = _work_dir(spark, "model_cost_ranges", tables_dir), typed_declarations(spark, tables_dir)
    groups = stage(spark, ranges.main_incident_group(declared), "incident_groups", input_fingerprint(spark, tables_dir))

    missed = trials.out_of_fold(train, lambda rows: trials.grown_trees(rows, f"{folder}/folds"), depths=(modeling.FOREST_PARAMS["maxDepth"],))
    missed = missed.toDF("disasterNumber", "y", "prediction", "n")
    errors = missed.groupBy("disasterNumber").agg(trials.weighted_mean(F.col("y") - F.col("prediction")).alias("error"))
    ranges.error_limits(errors.join(groups, "disasterNumber")).write.mode("overwrite").parquet(f"{folder}/limits")
    model = modeling.fit_forest(train)
    model.write().overwrite().save(f"{folder}/forest")

    waiting = outlook.unfunded_rows(declared, _summ(spark, tables_dir), _decl(spark, tables_dir))
    waiting = modeling.encode(waiting, _bundle(spark, tables_dir)["design"]).select(F.col("disasterNumber").alias("key"), "features", F.lit(1).alias("n"))
    both = test.select("key", "features", "n").unionByName(waiting)
    forecasts = model.transform(both).groupBy(F.col("key").alias("disasterNumber")).agg(trials.weighted_mean(F.col("prediction")).alias("predicted_log_cost"))
    cost = F.when(F.col(cleaning.LABEL).isNull(), 0.0).otherwise(F.col("target_total_recovery_cost"))
    actual = fact_table(spark, tables_dir).groupBy("disasterNumber").agg(F.max(cost).alias("actual_cost"))
    out = ranges.with_ranges(forecasts.join(groups, "disasterNumber"), spark.read.parquet(f"{folder}/limits")).join(actual, "disasterNumber", "left")
    return out.select("disasterNumber", "incident_group", "actual_cost", "predicted_cost", "lower_cost", "upper_cost")


# -- around a refresh -------------------------------------------------------------------------

def declaration_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What newly scanned declarations add, change or lose against the stored ones, per disaster."""
    scanned = ingestion.ingest_declarations(_unwrapped(spark, tables_dir))
    return outlook.declaration_changes(scanned, _decl(spark, tables_dir))


def prior_state_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier disasters of the same state, counted and costed, for each disaster and state."""
    return outlook.prior_state_exposure(fact_table(spark, tables_dir))


def forecast_unfunded_disasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted cost of declared disasters that have no funding summary yet."""
    rows = outlook.unfunded_rows(typed_declarations(spark, tables_dir), _summ(spark, tables_dir), _decl(spark, tables_dir))
    model = _fitted(spark, tables_dir, "forest")
    return outlook.cost_forecast(model.transform(modeling.encode(rows, _bundle(spark, tables_dir)["design"])))


def update_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tables and the fact table with newly scanned records, computed only where these make a difference."""
    stored = {"declarations": typed_declarations(spark, tables_dir), "disaster_summaries": typed_disaster_summaries(spark, tables_dir), "public_assistance": typed_public_assistance(spark, tables_dir)}
    tables, touched = updates.updated_tables(stored, _unwrapped(spark, tables_dir))
    folder = _work_dir(spark, "updated", tables_dir)
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    updates.update_fact_table(fact_table(spark, tables_dir), stored, tables, touched).write.mode("overwrite").parquet(f"{folder}/fact_table.parquet")
    return spark.read.parquet(f"{folder}/fact_table.parquet")


def forecast_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts for unfunded disasters beside the funding summaries that newer API scans hold."""
    waiting = _decl(spark, tables_dir).join(_summ(spark, tables_dir), "disasterNumber", "left_anti").select("disasterNumber")
    forecasts = forecast_cost_ranges(spark, tables_dir).join(waiting, "disasterNumber", "left_semi")
    records = ingestion.ingest_disaster_summaries(_unwrapped(spark, tables_dir), _decl(spark, tables_dir), latest=True)
    return ranges.forecast_followup(forecasts, updates.typed_records("disaster_summaries", records))


def comparable_disasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten funded disasters that the cost forest treats most like each unfunded one."""
    model, design = _fitted(spark, tables_dir, "forest"), _bundle(spark, tables_dir)["design"]
    waiting = outlook.unfunded_rows(typed_declarations(spark, tables_dir), _summ(spark, tables_dir), _decl(spark, tables_dir))
    funded = fact_table(spark, tables_dir).withColumn("label", F.lit(None).cast("double")).withColumn("cost", F.col("target_total_recovery_cost"))
    placed = lambda rows, *keep: written(precedents.leaves(model, modeling.encode(rows.select(*keep, *cleaning.PREDICTORS, "label").distinct(), design).select(*keep, "features")))
    return precedents.comparable_disasters(placed(waiting, "disasterNumber"), placed(funded, "disasterNumber", "cost"))


# -- what disasters cost ------------------------------------------------------------------------

def incident_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one event cost a state, over all the disasters declared for it."""
    return disaster_costs.incident_episodes(fact_table(spark, tables_dir))


def cost_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disaster costs for any mix of incident group, state, year and declaration type, saved as a table."""
    path = _work_dir(spark, "cost_cube", tables_dir)
    disaster_costs.cost_cube(fact_table(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def annual_cost_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each state and the country should set aside for a normal, a bad and a very bad year."""
    return disaster_costs.annual_cost_outlook(fact_table(spark, tables_dir))


def history_length_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a linear model fitted on each span of years predicts the year that follows."""
    return history_spans.history_length_test(fact_table(spark, tables_dir), _bundle(spark, tables_dir)["design"])


# -- how large projects are -----------------------------------------------------------------------

def _amount_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketches of project amounts, stored once for all jobs that ask for their quantiles."""
    plan = project_amounts.amount_sketches(typed_public_assistance(spark, tables_dir))
    return stage(spark, plan, "amount_sketches", input_fingerprint(spark, tables_dir))


def project_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How large projects are by incident type, state, size class and year, from stored sketches."""
    return project_amounts.project_amount_quantiles(_amount_sketches(spark, tables_dir))


def trailing_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How large the projects of the last twelve months were, for each month and incident group."""
    return project_amounts.trailing_amount_quantiles(_amount_sketches(spark, tables_dir))


def updated_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How large projects are with newly scanned records; only the disasters that these touch are sketched again."""
    stored = {"declarations": typed_declarations(spark, tables_dir), "disaster_summaries": typed_disaster_summaries(spark, tables_dir), "public_assistance": typed_public_assistance(spark, tables_dir)}
    tables, touched = updates.updated_tables(stored, _unwrapped(spark, tables_dir))
    sketches = project_amounts.updated_sketches(_amount_sketches(spark, tables_dir), tables["public_assistance"], touched)
    return project_amounts.project_amount_quantiles(written(sketches))


# -- what each category adds to the cost ------------------------------------------------------------

def category_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each state, incident type, year and combination of them adds to a disaster's cost."""
    return effects.category_effects(effects.funded_disasters(fact_table(spark, tables_dir)))


def category_effects_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether combinations of categories predict the cost of unseen disasters better than the categories alone."""
    rows = effects.funded_disasters(fact_table(spark, tables_dir))
    return effects.category_effects_test(rows, disaster_split(spark, tables_dir).select("disasterNumber", "split"))
