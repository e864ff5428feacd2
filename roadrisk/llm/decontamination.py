"""Detect and drop training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.batches import id_column, releasing_shuffles
from roadrisk.llm.phrase_index import PhraseIndex, text_hash
from roadrisk.sources.filesystem import ManagedFolder
from roadrisk.workspace import materialize, scratch_folder


def build_temp_index(docs: DataFrame) -> PhraseIndex:
    """Build a phrase index of ``docs`` on shared storage that is deleted when the application exits."""
    folder = ManagedFolder(
        docs.sparkSession, scratch_folder(docs.sparkSession, "phrase-index")
    )
    folder.remove_at_exit()
    return PhraseIndex.build(docs, f"{folder.path}/postings")


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark, using n-grams of ``window`` words.

    Items shorter than ``window`` must match in full. Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``
    (words covered by any match), ``item_ids`` (distinct, sorted as strings) and ``contaminated``. Null and empty
    texts never match, on either side. Items with a null id count towards ``n_hit`` but are omitted from
    ``item_ids``. Duplicate documents each get a row, duplicate items count once, and an empty benchmark flags
    no documents.
    """
    hits = (
        index.search(benchmark, window, slop)
        .groupBy("segment", "ordinal")
        .agg(
            _count_covered_words(
                F.sort_array(F.collect_set(F.struct("first_word", "last_word")))
            ).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, ["segment", "ordinal"], "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, leaving all columns unchanged."""
    report = measure_contamination(build_temp_index(docs), benchmark, window, slop)
    with releasing_shuffles(docs.sparkSession):
        # Wrap the join key in a struct so that null ids compare equal.
        contaminated_keys = report.where("contaminated").select(
            F.struct("doc_id", "text_hash").alias("key")
        )
        contaminated_keys = materialize(contaminated_keys, "contaminated")
    keyed_docs = docs.select(
        F.struct(id_column(), text_hash()).alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of a document's spans, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["last_word"] + 1)
        word_count = acc["words"] + end - F.greatest(acc["end"], span["first_word"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(zero.alias("words"), zero.alias("end")),
        merge_span,
        lambda acc: acc["words"],
    )
