"""Generic helpers for building, conforming and profiling columns."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, that is evaluated exactly once per row.

    With ``withColumn``, Spark inlines the expression into every downstream filter that references the column.
    It cannot inline a generator's output, while filters on other columns are still pushed down to the scan.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def records(rows: Collection[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per mapping of column names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Collection[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as a fitted model's statistics."""
    return spark.range(1, numPartitions=1).select(records(rows))


def conform_columns(
    df: DataFrame,
    target_schema: Mapping[str, str],
    required: Collection[str] = (),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast the columns in ``target_schema``, matching names case-insensitively.

    ``aliases`` maps alternative names to target names, and the first matching column is used. A missing column
    is filled with nulls, or raises ``ValueError`` if it is ``required``. Values that fail to cast become null.
    """
    name_mapping = {name.lower(): name for name in target_schema}
    name_mapping.update(
        {alias.lower(): name for alias, name in (aliases or {}).items()}
    )
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    matched_cols: dict[str, Column] = {}
    for source_name, positional_name in zip(df.columns, positional_df.columns):
        if source_name.lower() in name_mapping:
            matched_cols.setdefault(
                name_mapping[source_name.lower()], F.col(positional_name)
            )
    if missing := [name for name in required if name not in matched_cols]:
        raise ValueError(
            f"The input has no column {', '.join(missing)}; it has {df.columns}"
        )
    return positional_df.select(
        *(
            matched_cols.get(name, F.lit(None)).try_cast(data_type).alias(name)
            for name, data_type in target_schema.items()
        )
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null count, computed in a single scan."""
    counts_df = df.agg(
        F.count("*").alias("rows"),
        F.array(*(F.count(_quoted_col(name)) for name in df.columns)).alias("filled"),
    )
    column_profiles = [
        {
            "column_name": name,
            "position": index + 1,
            "data_type": data_type,
            "row_count": F.col("rows"),
            "column_count": len(df.columns),
            "null_count": F.col("rows") - F.col("filled")[index],
        }
        for index, (name, data_type) in enumerate(df.dtypes)
    ]
    return counts_df.select(records(column_profiles))
