"""An exact set-containment join with prefix, length and positional filters (Xiao et al., 2008), in plain SQL."""

import json
import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def containment_join(
    blocks: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Return (block, template) pairs where the block has at least ``threshold`` of the template's distinct tokens.

    ``blocks`` must have an array column ``tokens``. Its other columns are returned with ``template`` (the index
    into ``templates``) and ``containment``. Null arrays, empty arrays and empty templates never match.

    Tokens are ordered by block frequency, rarest first. The first token shared by a matching pair must then
    fall in a short prefix of both, so only prefixes are joined. Blocks are never shuffled: counts are
    pre-aggregated map-side, and collected or broadcast data is bounded by the size of ``templates``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vocabulary = sorted({token for template in templates for token in template})
    # Out-of-vocabulary tokens cannot contribute to any overlap.
    known_tokens = F.array_distinct(
        F.filter("tokens", lambda token: token.isin(vocabulary))
    )
    passthrough_columns = blocks.drop("tokens", "template", "containment").columns
    token_sets = blocks.select(
        F.struct(*passthrough_columns).alias("block"), known_tokens.alias("tokens")
    )
    frequency = dict(
        token_sets.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted(vocabulary, key=lambda token: (frequency.get(token, 0), token))

    prefixes = _template_prefixes(templates, token_order, threshold)
    min_overlap = min((row["needed"] for row in prefixes), default=1)
    # Build the table from a literal so that reading it needs no Python worker.
    schema = "array<struct<rank int, template_place int, template int, wanted array<int>, needed int>>"
    prefixes = blocks.sparkSession.tvf.inline(
        F.from_json(F.lit(json.dumps(prefixes)), schema)
    )

    # Put the most frequent tokens first so that the linear search usually ends early.
    tokens_desc = F.lit(token_order[::-1]).cast("array<string>")
    ranks = F.transform(
        "tokens",
        lambda token: (len(token_order) - F.array_position(tokens_desc, token)).cast(
            "int"
        ),
    )
    ranked = token_sets.where(F.size("tokens") >= min_overlap).select(
        "block", F.sort_array(ranks).alias("held")
    )
    prefix = F.slice("held", 1, F.greatest(F.size("held") - min_overlap + 1, F.lit(0)))
    probes = ranked.select(
        "block", "held", F.posexplode(prefix).alias("block_place", "rank")
    )

    length_filter = F.size("held") >= F.col("needed")
    # Positional filter: if this is the first shared token, the shorter remaining suffix bounds the overlap.
    max_overlap = F.least(
        F.size("held") - F.col("block_place"),
        F.size("wanted") - F.col("template_place"),
    )
    candidates = probes.join(F.broadcast(prefixes), "rank").where(
        length_filter & (max_overlap >= F.col("needed"))
    )
    overlap = F.array_intersect("held", "wanted")
    # Deduplicate pairs that join on several tokens by keeping only the match on the first shared token.
    matches = candidates.where(
        (F.size(overlap) >= F.col("needed")) & (F.array_min(overlap) == F.col("rank"))
    )
    return matches.select(
        "block.*", "template", (F.size(overlap) / F.size("wanted")).alias("containment")
    )


def _template_prefixes(
    templates: Sequence[Collection[str]], token_order: list[str], threshold: float
) -> list[dict]:
    """Return one row per prefix token of each template, with the template's required overlap."""
    rank_by_token = {token: rank for rank, token in enumerate(token_order)}
    rows = []
    for index, template in enumerate(templates):
        ranks = sorted({rank_by_token[token] for token in template})
        min_overlap = max(math.ceil(threshold * len(ranks) - 1e-9), 1)
        for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
            rows.append(
                {
                    "rank": rank,
                    "template_place": position,
                    "template": index,
                    "wanted": ranks,
                    "needed": min_overlap,
                }
            )
    return rows
