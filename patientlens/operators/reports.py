"""Dashboard reports over the role views: KPIs, chart data and drill-down.

Reports run after each role's de-duplication.  Grouped counts drop rows whose
group key is NULL (a chart has no bar for "no value"), while the filter options
keep NULL as one selectable value.  Every report reads the three views as one
``Role``-tagged table (``access.report_views``) and returns the rows of all
three roles at once, so a dashboard needs one query per panel and the results
are read once per panel, not once per role.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.operators.access import ROLES, stack_views

ALL = "All"


def _stacked(views) -> DataFrame:
    """Reports take the ``Role``-tagged views of ``access.report_views`` (or a dict of views)."""
    return stack_views(views) if isinstance(views, dict) else views


def _all_roles(spark) -> DataFrame:
    return spark.createDataFrame([(r,) for r in ROLES], "Role string")


def report_kpis(views) -> DataFrame:
    """Rows, distinct non-NULL anomaly types and countries of each role's view."""
    stacked = _stacked(views)
    counts = stacked.groupBy("Role").agg(
        F.count(F.lit(1)).alias("TotalAnomalies"),
        F.count_distinct("AnomalyType").alias("AnomalyTypes"),
        F.count_distinct("Country").alias("Countries"))
    return (_all_roles(stacked.sparkSession).join(counts, "Role", "left")
            .select("Role", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("TotalAnomalies", "AnomalyTypes", "Countries")]))


def rate_pct(rows, population) -> F.Column:
    """100 * rows / population, half away from zero to one decimal; NULL for 0."""
    return F.round(F.try_divide(F.lit(100.0) * rows, population), 1)


def report_anomaly_rate(admin_view: DataFrame, population: DataFrame | int) -> DataFrame:
    """Administrator's flag rate per hundred intake rows.

    ``population`` is either a number or a table whose row count is used.
    """
    rows = admin_view.agg(F.count(F.lit(1)).alias("AdminRows"))
    if isinstance(population, DataFrame):
        pop = population.agg(F.count(F.lit(1))).scalar()
    else:
        pop = F.lit(int(population))
    return rows.select(
        F.col("AdminRows").cast("bigint").alias("AdminRows"),
        pop.cast("bigint").alias("Population"),
        rate_pct(F.col("AdminRows"), pop.cast("bigint")).alias("RatePct"),
    )


def report_by_type(views) -> DataFrame:
    """Rows per non-NULL anomaly type in each role's view (bar chart)."""
    return (_stacked(views).filter(F.col("AnomalyType").isNotNull())
            .groupBy("Role", "AnomalyType").agg(F.count(F.lit(1)).alias("Count"))
            .orderBy("Role", "AnomalyType"))


def report_by_country(views) -> DataFrame:
    """Rows per non-NULL country in each role's view and the country's share (pie chart).

    The share's denominator is a per-role total joined back; the aggregated
    table has one row per (role, country).
    """
    counts = (_stacked(views).filter(F.col("Country").isNotNull())
              .groupBy("Role", "Country").agg(F.count(F.lit(1)).alias("Count")))
    totals = counts.groupBy("Role").agg(F.sum("Count").alias("_total"))
    return (counts.join(F.broadcast(totals), "Role")
            .select("Role", "Country", "Count", (F.col("Count") / F.col("_total")).alias("Share")))


def report_by_country_type(views) -> DataFrame:
    """Rows per (country, anomaly type) in each role's view (stacked bars)."""
    return (_stacked(views)
            .filter(F.col("Country").isNotNull() & F.col("AnomalyType").isNotNull())
            .groupBy("Role", "Country", "AnomalyType").agg(F.count(F.lit(1)).alias("Count")))


def report_age_histogram(views, width: int = 5) -> DataFrame:
    """Age histogram per anomaly type with fixed-width bins; empty bins are absent."""
    bin_start = (F.floor(F.col("Age") / F.lit(width)) * F.lit(width)).cast("int")
    return (_stacked(views)
            .filter(F.col("Age").isNotNull() & F.col("AnomalyType").isNotNull())
            .groupBy("Role", bin_start.alias("BinStart"), "AnomalyType")
            .agg(F.count(F.lit(1)).alias("Count")))


_FILTER_FIELDS = ("Country", "AnomalyType", "CancerStage")


def report_filter_options(views) -> DataFrame:
    """Distinct values offered by each drill-down filter of each role.

    Values are text; NULL is kept as one value; stages sort numerically.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("Field"), F.col(f).cast("string").alias("Value"),
                 (F.col(f).cast("double") if f == "CancerStage"
                  else F.lit(None).cast("double")).alias("_num"))
        for f in _FILTER_FIELDS
    ]))
    return (_stacked(views).select("Role", stacked.alias("o")).select("Role", "o.*").distinct()
            .orderBy("Role", "Field", F.asc_nulls_first("_num"), F.asc_nulls_first("Value"))
            .drop("_num"))


def drilldown_filter(view: DataFrame, country: str = ALL, anomaly_type: str = ALL,
                     stage: int | str = ALL) -> DataFrame:
    """View rows matching the chosen country, anomaly type and stage ('All' = any).

    The stage filter is skipped when the view has no stage column.  A NULL
    column never equals a chosen value.
    """
    out = view
    if country != ALL:
        out = out.filter(F.col("Country") == F.lit(country))
    if anomaly_type != ALL:
        out = out.filter(F.col("AnomalyType") == F.lit(anomaly_type))
    if stage != ALL and "CancerStage" in view.columns:
        out = out.filter(F.col("CancerStage") == F.lit(int(stage)))
    return out


def report_filtered_count(views, country: str = ALL, anomaly_type: str = ALL,
                          stage: int | str = ALL) -> DataFrame:
    """Drill-down row count per role after the filters; 0 when nothing matches."""
    stacked = _stacked(views)
    counts = (drilldown_filter(stacked, country, anomaly_type, stage)
              .groupBy("Role").agg(F.count(F.lit(1)).alias("Records")))
    return (_all_roles(stacked.sparkSession).join(counts, "Role", "left")
            .select("Role", F.coalesce(F.col("Records"), F.lit(0)).cast("bigint").alias("Records")))


def drilldown_cube(views) -> DataFrame:
    """Row count of every drill-down selection per role; NULL in a filter column means 'All'.

    Selections that match nothing are absent.  A NULL in a view matches no chosen value.
    """
    sets = [["Role", *[f for f, used in zip(_FILTER_FIELDS, use) if used]] for use in product((0, 1), repeat=3)]
    cube = _stacked(views).groupingSets(sets, "Role", *_FILTER_FIELDS).agg(
        F.count("*").alias("Records"), *[F.grouping(f).alias(f"_all_{f}") for f in _FILTER_FIELDS])
    for field in _FILTER_FIELDS:
        cube = cube.filter((F.col(f"_all_{field}") == 1) | F.col(field).isNotNull())
    return cube.select("Role", *_FILTER_FIELDS, "Records")


def scatter_points(filtered_view: DataFrame) -> DataFrame:
    """Tumour size against survival with the anomaly type; repeats kept.

    Only views that carry both measures (administrator and analyst) have it.
    """
    missing = {"TumorSize", "SurvivalRate"} - set(filtered_view.columns)
    if missing:
        raise PermissionError(f"this view has no {sorted(missing)}; no scatter plot")
    return filtered_view.select("TumorSize", "SurvivalRate", "AnomalyType")
