"""Impute, encode and assemble model inputs into feature vectors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions.features import (
    CATEGORY_DEFAULTS,
    NUMERIC_FEATURES,
    feature_columns,
)
from roadrisk.functions.numbers import finite_or_null, total
from roadrisk.operators.cleaning import imputed_columns
from roadrisk.operators.columns import records
from roadrisk.operators.ranking import ranking_order
from roadrisk.schemas import WEATHER_READING_COLUMNS
from roadrisk.workspace import materialize

# Schema of the category code lookup table. The join key has the form ``<feature>=<category>``.
CODES_SCHEMA = "key string, code int"

# Two adjacent doubles whose midpoint rounds up to the larger, so a threshold there does not separate them.
_EMPTY_SLOT = (math.nextafter(0.5, 0), 0.5)


def as_nominal(index: Column, name: str, num_values: int) -> Column:
    """Cast and alias an index column, with MLlib metadata marking it as nominal with ``num_values`` categories."""
    return index.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_values}}
    )


def index_categories(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, and compute ``extra_aggs`` per category."""
    feature_categories = [
        {"feature": name, "category": F.coalesce(name, F.lit(default))}
        for name, default in CATEGORY_DEFAULTS.items()
    ]
    frequency_window = Window.partitionBy("feature").orderBy(
        *ranking_order("accidents", "category")
    )
    return (
        df.select("*", records(feature_categories))
        .groupBy("feature", "category")
        .agg(F.count("*").alias("accidents"), *extra_aggs)
        .withColumn("category_index", F.row_number().over(frequency_window) - 1)
    )


def _category_key(feature: Column, category: Column) -> Column:
    return F.concat(feature, F.lit("="), category)


@dataclass(frozen=True)
class FeaturePreparation:
    """Preprocessing state fitted on the training data: imputation means and category codes.

    A vector holds the 19 numeric features followed by a one-hot block per categorical feature. The least
    frequent category is dropped and encodes as all zeros, as do categories unseen in training. Cardinality
    is unlimited because ``codes`` remains a lookup DataFrame that is joined to the input.
    """

    means: dict[str, float | None]
    category_counts: dict[str, int]
    codes: DataFrame = field(compare=False)

    @classmethod
    def fit(cls, df: DataFrame) -> "FeaturePreparation":
        """Compute imputation means and category codes from ``df``."""
        return cls.fit_and_count(df, ())[0]

    @classmethod
    def fit_and_count(
        cls, df: DataFrame, conditions: Sequence[Column]
    ) -> tuple["FeaturePreparation", list[int]]:
        """Like :meth:`fit`, but also count the rows matching each condition, in a single scan of ``df``.

        Each row has exactly one category per feature, so summing over one feature's categories gives global totals.
        """
        count_exprs = {
            f"meeting_{index}": F.count_if(condition)
            for index, condition in enumerate(conditions)
        }
        agg_exprs = {
            **count_exprs,
            **{
                f"{name}_sum": F.sum(finite_or_null(F.col(name)))
                for name in WEATHER_READING_COLUMNS
            },
            **{
                f"{name}_count": F.count(finite_or_null(F.col(name)))
                for name in WEATHER_READING_COLUMNS
            },
        }
        indexed_df = materialize(
            index_categories(df, *(agg_exprs[name].alias(name) for name in agg_exprs)),
            "categories",
        )
        totals = indexed_df.agg(
            *(
                F.count_if(F.col("feature") == name).alias(name)
                for name in CATEGORY_DEFAULTS
            ),
            *(
                total(
                    F.when(F.col("feature") == min(CATEGORY_DEFAULTS), F.col(name))
                ).alias(name)
                for name in agg_exprs
            ),
        ).first()
        finite_counts = {
            name: totals[f"{name}_count"] for name in WEATHER_READING_COLUMNS
        }
        means = {
            name: totals[f"{name}_sum"] / count if count else None
            for name, count in finite_counts.items()
        }
        codes_df = indexed_df.select(
            _category_key(F.col("feature"), F.col("category")), "category_index"
        ).toDF("key", "code")
        return cls(
            means, {name: totals[name] for name in CATEGORY_DEFAULTS}, codes_df
        ), [totals[name] for name in count_exprs]

    def slot_features(self) -> list[str]:
        """Return the source feature name for each slot of the feature vector."""
        one_hot_features = (
            name
            for name in CATEGORY_DEFAULTS
            for _ in range(self.category_counts[name] - 1)
        )
        return [*NUMERIC_FEATURES, *one_hot_features]

    def _join_codes(self, df: DataFrame, name: str, how: str) -> DataFrame:
        join_key = _category_key(
            F.lit(name), F.coalesce(name, F.lit(CATEGORY_DEFAULTS[name]))
        )
        return df.join(
            self.codes.toDF("_key", f"_{name}_code"), join_key == F.col("_key"), how
        ).drop("_key")

    def drop_unseen(self, df: DataFrame) -> DataFrame:
        """Drop rows with categories unseen in training, for callers that do not want the all-zeros fallback."""
        for name in CATEGORY_DEFAULTS:
            df = self._join_codes(df, name, "left_semi")
        return df

    def _numbers(self) -> dict[str, Column]:
        features = feature_columns(imputed_columns(self.means))
        return {
            f"_{name}": F.coalesce(features[name], F.lit(0.0))
            for name in NUMERIC_FEATURES
        }

    def coded(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols`` and the features of :meth:`transform`, with category codes instead of one-hot blocks."""
        for name in CATEGORY_DEFAULTS:
            df = self._join_codes(df, name, "left")
        code_cols = {
            name: F.coalesce(f"_{name}_code", F.lit(self.category_counts[name] - 1))
            for name in CATEGORY_DEFAULTS
        }
        return df.select(
            *keep_cols,
            *(
                column.alias(name)
                for name, column in (self._numbers() | code_cols).items()
            ),
        )

    def numeric_vectors(self, coded_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Select ``keep_cols`` and a dense, all-continuous ``features`` vector from the output of :meth:`coded`.

        Trees fitted on these vectors can score those from :meth:`transform`. Candidate splits are midpoints of
        sampled values, and the sample may miss a rare category. Inactive one-hot slots therefore alternate between
        two values, which gives every such slot the threshold 0.5 and keeps inactive values on the same side as 0.
        """
        inactive = F.col("_empty")
        arrays = [F.array(*(f"_{name}" for name in NUMERIC_FEATURES))]
        for name in CATEGORY_DEFAULTS:
            code = F.col(name)
            trailing_slots = self.category_counts[name] - 2 - code
            runs = (
                (inactive, code),
                (F.lit(1.0), (trailing_slots >= 0).cast("int")),
                (inactive, trailing_slots),
            )
            arrays += [F.array_repeat(value, length) for value, length in runs]
        alternating_value = F.lit(list(_EMPTY_SLOT))[
            F.monotonically_increasing_id() % 2
        ]
        return coded_df.withColumn("_empty", alternating_value).select(
            *keep_cols, array_to_vector(F.concat(*arrays)).alias("features")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, preserving all rows and other columns."""
        numeric_cols = self._numbers()
        one_hot_features = [
            name for name in CATEGORY_DEFAULTS if self.category_counts[name] > 1
        ]
        code_cols, index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in one_hot_features]
            for suffix in ("code", "index", "block")
        )
        prepared_df = df
        for name, code_col, index_col in zip(one_hot_features, code_cols, index_cols):
            # With cardinality in the metadata, the encoder fits without scanning data, so it also works on streams.
            cardinality = self.category_counts[name]
            nominal = as_nominal(
                F.coalesce(code_col, F.lit(cardinality - 1)), index_col, cardinality
            )
            prepared_df = self._join_codes(prepared_df, name, "left").select(
                "*", nominal
            )
        prepared_df = prepared_df.withColumns(numeric_cols)
        if one_hot_features:
            prepared_df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(prepared_df)
                .transform(prepared_df)
            )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *one_hot_cols],
            outputCol="features",
            handleInvalid="keep",
        )
        return assembler.transform(prepared_df).drop(
            *numeric_cols, *code_cols, *index_cols, *one_hot_cols
        )
