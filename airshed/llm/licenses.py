"""Detect licence names and notices by diagonal voting. No Python code runs on the executors.

Each word k-gram in a text is hashed and joined to an index of template k-gram positions. Each match votes for the
diagonal ``position in text - position in template``. An exact copy puts all its votes on one diagonal, while each word
insertion or deletion shifts the remaining votes to an adjacent one, so nearby diagonals are merged into a candidate
span before verification. The texts are read once, and only the matches are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.errors import InvalidRequestError
from airshed.llm.batches import create_local_dataframe
from airshed.llm.columns import ascii_lower, sanitize_text
from airshed.llm.license_templates import TEMPLATES, Template
from airshed.operators.joins import broadcast_if_small
from airshed.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NAME_GRAM_WORDS = 2

_TEMPLATE_COLUMNS = ("template", "label", "is_name", "template_words")
_INDEX_SCHEMA = "template int, label string, is_name boolean, template_words int, template_position int, k int, wording string"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 4,
    max_drift: int = 6,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, verified licence ``spans``, their ``labels`` and a ``score`` for each input row.

    Texts are tokenised into runs of letters and digits, with ASCII letters lower-cased. Notices are matched on n-grams
    of ``ngram_size`` words and names on bigrams. Diagonals up to ``max_drift`` apart are merged. A span's
    ``similarity`` is the number of words it shares with the template, divided by the length of the longer of the two.
    Names require a similarity of 1 and notices require ``min_similarity``. Among overlapping notices, only the best
    matches are kept, including ties.

    Each span has zero-based ``first_word`` and ``last_word``, ``template`` (an index into ``templates``), ``label`` and
    ``similarity``. ``score`` is the highest similarity, or 0. Texts are never truncated, and a null or empty text has
    no words and no spans. Duplicate rows and null ids are scanned normally, empty input produces an empty result, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    matches = materialize(_match_ngrams(docs, templates, ngram_size), "license-votes")
    spans = _filter_by_similarity(
        _merge_diagonals(matches.filter(F.col("template").isNotNull()), max_drift),
        min_similarity,
    )
    span = F.struct("first_word", "last_word", "template", "label", "similarity")
    spans_per_row = (
        _keep_best_notices(spans)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return (
        matches.filter(F.col("template").isNull())
        .join(spans_per_row, "row", "left")
        .select("doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))
        .withColumn("labels", distinct_labels(F.col("spans")))
        .withColumn("score", F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)))
    )


def distinct_labels(spans: Column) -> Column:
    """Return the sorted, distinct labels in an array of spans."""
    return F.sort_array(F.array_distinct(spans["label"]))


def _build_template_ngrams(
    templates: Sequence[Template], ngram_size: int
) -> list[tuple]:
    ngrams = []
    for idx, (label, text, is_name) in enumerate(templates):
        words = re.findall(WORD_PATTERN, text.encode().lower().decode())
        k = min(len(words), NAME_GRAM_WORDS if is_name else ngram_size)
        if k < 1:
            raise InvalidRequestError(f"the template for {label} gives no k-gram")
        for position in range(len(words) - k + 1):
            ngrams.append(
                (
                    idx,
                    label,
                    is_name,
                    len(words),
                    position,
                    k,
                    " ".join(words[position : position + k]),
                )
            )
    if not ngrams:
        raise InvalidRequestError("there are no licence templates to look for")
    return ngrams


def _match_ngrams(
    docs: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per k-gram match between a text and a template, plus one row per text with a null template."""
    ngrams = _build_template_ngrams(templates, ngram_size)
    lengths = sorted({k for *_, k, _ in ngrams})
    index = create_local_dataframe(docs.sparkSession, ngrams, _INDEX_SCHEMA).withColumn(
        "hash", F.xxhash64(F.split("wording", " "))
    )

    # Prepend an empty sentinel word that never matches, so every text gets its own row even if it has no words.
    words = F.concat(
        F.array(F.lit("")),
        F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(WORD_PATTERN), 0),
    )
    texts = docs.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        (F.size("words") - 1).cast("bigint").alias("n_words"),
        *(
            F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
            for shift in range(lengths[-1])
        ),
    )
    shifted = [f"word_{shift}" for shift in range(lengths[-1])]
    ngram = [F.col("ahead")[name] for name in shifted]
    exploded = texts.select(
        "row",
        "doc_id",
        "n_words",
        F.posexplode(F.arrays_zip(*shifted)).alias("place", "ahead"),
    )
    hashed = exploded.select(
        "*",
        F.posexplode(F.array(*(F.xxhash64(*ngram[:k]) for k in lengths))).alias(
            "nth", "hash"
        ),
    )
    same_words = F.array_join(F.slice(F.array(*ngram), 1, F.col("k")), " ") == F.col(
        "wording"
    )
    # Longer k-grams are truncated at the end of a text and would otherwise duplicate a shorter k-gram's match.
    same_length = F.lit(lengths)[F.col("nth")] == F.col("k")
    return (
        hashed.join(broadcast_if_small(index, len(ngrams)), "hash", "left")
        .filter(
            F.when(F.col("k").isNull(), F.col("place") + F.col("nth") == 0).otherwise(
                same_length & same_words
            )
        )
        .withColumn("position", F.col("place") - 1)
        .select(
            "row",
            "doc_id",
            "n_words",
            *_TEMPLATE_COLUMNS,
            "position",
            "template_position",
            "k",
        )
    )


def _merge_diagonals(matches: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into candidate spans, with the matched word positions in the text and the template."""
    diagonals = (
        matches.repartition("row")
        .groupBy(
            "row",
            *_TEMPLATE_COLUMNS,
            (F.col("position") - F.col("template_position")).alias("diagonal"),
        )
        .agg(
            _collect_array_union(
                F.sequence(
                    "template_position", F.col("template_position") + F.col("k") - 1
                )
            ).alias("matched")
        )
    )
    window_spec = Window.partitionBy("row", "template").orderBy("diagonal")
    # Back-to-back copies are one template length apart and must not be merged.
    max_gap = F.when(F.col("is_name"), 0).otherwise(
        F.least(F.lit(max_drift), F.col("template_words") / 2)
    )
    is_same_band = F.col("diagonal") - F.lag("diagonal").over(window_spec) <= max_gap
    return (
        diagonals.withColumn(
            "band", F.sum(F.when(is_same_band, 0).otherwise(1)).over(window_spec)
        )
        .groupBy("row", *_TEMPLATE_COLUMNS, "band")
        .agg(
            _collect_array_union(F.col("matched")).alias("in_template"),
            _collect_array_union(
                F.transform("matched", lambda position: position + F.col("diagonal"))
            ).alias("in_text"),
        )
    )


def _filter_by_similarity(candidates: DataFrame, min_similarity: float) -> DataFrame:
    spans = candidates.withColumns(
        {"first_word": F.array_min("in_text"), "last_word": F.array_max("in_text")}
    )
    n_shared = F.least(F.size("in_template"), F.size("in_text"))
    max_length = F.greatest(
        "template_words", F.col("last_word") - F.col("first_word") + 1
    )
    spans = spans.withColumn("similarity", n_shared / max_length)
    return spans.filter(
        F.col("similarity") >= F.when(F.col("is_name"), 1.0).otherwise(min_similarity)
    )


def _keep_best_notices(spans: DataFrame) -> DataFrame:
    """Keep the highest-similarity spans in each group of overlapping spans.

    Related licences differ by only a word or two, so one notice can match several templates.
    """
    window_spec = Window.partitionBy("row", "is_name").orderBy("first_word", "template")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = 2 * prev_max_end >= F.col("first_word") + F.col("last_word")
    return (
        spans.withColumn(
            "passage", F.sum(F.when(overlaps, 0).otherwise(1)).over(window_spec)
        )
        .withColumn(
            "best",
            F.max("similarity").over(Window.partitionBy("row", "is_name", "passage")),
        )
        .filter(F.col("similarity") == F.col("best"))
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))
