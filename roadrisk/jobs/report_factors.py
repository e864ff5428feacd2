"""Generate the report on collision contributing factors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.text import pad_right
from roadrisk.operators import factors
from roadrisk.sources import filesystem
from roadrisk.sources.versions import VersionedFolder
from roadrisk.workspace import materialize, run_concurrently

MAX_REPORTED_FACTORS = 50

_REPORT_TEMPLATE = """\
COLLISION CONTRIBUTING FACTORS

Overview:
  Collisions: {collisions:,}
  Factor instances: {instances:,}
  Distinct factors: {distinct_factors:,}

Most frequent factors:
{frequent}

Casualties:
  Injured: {injured:,}
  Killed: {killed:,}

Factors with the highest total casualty score:
{costly}

Most dangerous factors:
{dangerous}
"""


def _format_ranking_line(metrics_format: str, *metric_columns: str) -> Column:
    return F.format_string(
        f"  %2d. %s {metrics_format}",
        "rank",
        pad_right(F.col("factor"), 50),
        *metric_columns,
    ).alias("line")


def _render_ranking(ranking: DataFrame) -> str:
    return "\n".join(
        row.line for row in sorted(ranking.select("rank", "line").collect())
    )


def report_factors(collisions: DataFrame, output: str) -> DataFrame:
    """Overwrite ``report.txt`` in ``output`` and return the 50 most frequent factors with their report lines.

    ``collisions`` is scanned once; every section of the report is derived from the per-factor totals.
    """
    spark = collisions.sparkSession
    totals = materialize(factors.factor_totals(collisions), "factor-totals")
    overview = factors.collision_overview(totals).first()
    top_factors = factors.rank_by_frequency(totals, MAX_REPORTED_FACTORS).select(
        "rank",
        "factor",
        "instances",
        "percent",
        F.lit(overview.collisions).cast("bigint").alias("total_collisions"),
        F.lit(overview.instances).cast("bigint").alias("total_instances"),
        F.lit(overview.distinct_factors).cast("bigint").alias("distinct_factors"),
        _format_ranking_line("%,8d (%5.2f%%)", "instances", "percent"),
    )
    rankings = {
        "frequent": top_factors,
        "costly": factors.rank_by_total_score(totals).select(
            "rank",
            _format_ranking_line(
                "total %,12.1f  mean %5.2f  instances %,9d",
                "total_score",
                "avg_score",
                "instances",
            ),
        ),
        "dangerous": factors.rank_by_impact(totals).select(
            "rank",
            _format_ranking_line(
                "injured %,9d  killed %,6d  impact %,9d", "injured", "killed", "impact"
            ),
        ),
    }
    sections = dict(
        zip(rankings, run_concurrently(spark, _render_ranking, rankings.values()))
    )
    with VersionedFolder(spark, output).new_version() as folder:
        filesystem.write_text(
            spark,
            f"{folder}/report.txt",
            _REPORT_TEMPLATE.format(**overview.asDict(), **sections),
        )
    return top_factors
