"""Detect and remove test-set passages that have leaked into training text.

Texts and test items are tokenised into runs of letters and digits, with ASCII letters lower-cased. Each task streams
its texts through a suffix automaton built from the items, which tracks the longest match ending at every word. The
corpus is only shuffled if the items do not fit in a single automaton.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.errors import InvalidRequestError
from airshed.llm.batches import with_batch_columns, to_list_array
from airshed.llm.columns import columns_except, sanitize_text
from airshed.llm.suffix_automaton import ItemAutomaton
from airshed.llm.words import ALPHANUMERIC, Words, reduce_groups
from airshed.operators.joins import skew_join
from airshed.workspace import materialize

_SPANS_TYPE = (
    "array<struct<first_word:bigint, last_word:bigint, start:bigint, end:bigint>>"
)
_MATCHES_SCHEMA = f"n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, spans {_SPANS_TYPE}"
_PRIOR_MATCHES_TYPE = (
    f"struct<longest_match:bigint, item_ids:array<string>, spans:{_SPANS_TYPE}>"
)


@dataclass(frozen=True)
class LeakLimits:
    """Leak thresholds: a match must span at least ``window`` words or cover ``item_coverage`` of an item.

    Items are hash-partitioned into automata of about ``automaton_bytes`` of text. Each automaton costs one pass over
    the corpus and roughly 30 times its text size in task memory. ``automaton_bytes`` never affects the results.
    """

    window: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 4 * 2**20

    def __post_init__(self):
        if (
            self.window < 1
            or self.automaton_bytes < 1
            or not 0 < self.item_coverage <= 1
        ):
            raise InvalidRequestError(
                f"sizes must be positive and the coverage within (0, 1]: {self}"
            )


def find_leaks(
    docs: DataFrame, items: DataFrame, limits: LeakLimits = LeakLimits()
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and the test ``items`` (``item_id``, ``text``).

    ``n_words`` is the word count and ``n_hit`` is the number of leaked words. ``longest_match`` is the length of the
    longest leak, or 0. ``item_ids`` lists the leaked items, sorted as strings. ``spans`` holds the maximal runs of
    leaked words, as word indices (``first_word``, ``last_word``) and code point offsets (``start``, exclusive ``end``).
    Existing columns with these names are replaced.

    Texts are never truncated, and a null text has no words. Items without words match nothing, a null item id is
    treated as the empty string, and duplicate items count once. A passage shared by several items is reported for all
    of them. Every row of ``docs`` is preserved, including duplicates. Empty ``docs`` produces an empty result, and
    empty ``items`` produces no leaks.
    """
    return _scan(
        docs,
        list(_broadcast_automata(items, limits)),
        _BatchLeaks.findings,
        _MATCHES_SCHEMA,
    )


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    limits: LeakLimits = LeakLimits(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Replace each leaked span in ``docs`` with a newline, and update ``n_chars`` if present.

    A document is dropped if its fraction of leaked words exceeds ``max_hit_share``, or if removing the spans joins the
    remaining words into a new leak. Rows without leaks, including null and empty texts, are returned unchanged.
    """
    automata = list(_broadcast_automata(items, limits))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    df = _scan(
        rows,
        automata,
        partial(_BatchLeaks.cut, max_hit_share=max_hit_share),
        "remainder string, kept boolean",
    )
    df = df.filter("kept").select("doc", F.col("remainder").alias("text"))
    if unchecked := automata[:-1]:
        df = _scan(
            materialize(df, "cut-texts"),
            unchecked,
            _BatchLeaks.findings,
            _MATCHES_SCHEMA,
        ).filter("n_hit = 0")

    cleaned_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        cleaned_doc = cleaned_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return df.select(
        F.when(F.col("text").isNull(), F.col("doc")).otherwise(cleaned_doc).alias("doc")
    ).select("doc.*")


def _broadcast_automata(items: DataFrame, limits: LeakLimits) -> Iterator[Broadcast]:
    items = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
        sanitize_text().alias("text"),
    )
    items = items.distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / limits.automaton_bytes
    )
    for shard in range(n_shards):
        ids, texts = (
            items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_shards)) == shard)
            .toArrow()
            .columns
        )
        automaton = ItemAutomaton(
            ids.to_pylist(), texts.combine_chunks(), limits.window, limits.item_coverage
        )
        yield items.sparkSession.sparkContext.broadcast(automaton)


def _scan(
    docs: DataFrame,
    automata: list[Broadcast],
    output_fn: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Scan ``docs`` with all ``automata`` and add the ``schema`` columns that ``output_fn`` builds from ``_BatchLeaks``.

    Every pass except the last keeps only the matching texts; the last pass merges those matches with its own.
    """
    *others, last = automata
    null_matches = F.lit(None).cast(_PRIOR_MATCHES_TYPE)
    if not others:
        return _scan_with_automaton(docs, last, null_matches, output_fn, schema)

    new_cols = StructType.fromDDL(schema).names
    digest = F.sha2(sanitize_text(), 256).alias("digest")
    hit_dfs = (
        _scan_with_automaton(
            docs, other, null_matches, _BatchLeaks.findings, _MATCHES_SCHEMA
        ).filter("n_hit > 0")
        for other in others
    )
    hits = (
        reduce(DataFrame.union, hit_dfs)
        .select(digest, "longest_match", "item_ids", "spans")
        .distinct()
    )
    aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    prior_df = hits.groupBy("digest").agg(
        F.struct(F.max("longest_match").alias("longest_match"), *aggs).alias("hits")
    )
    joined = skew_join(
        docs.select(F.struct(*columns_except(docs, new_cols)).alias("row"), digest),
        prior_df,
        ["digest"],
        "left",
    )
    return _scan_with_automaton(
        joined.select("*", "row.text"), last, F.col("hits"), output_fn, schema
    ).select("row.*", *new_cols)


def _scan_with_automaton(
    docs: DataFrame,
    automaton: Broadcast,
    prior_matches_col: Column,
    output_fn: Callable[..., dict],
    schema: str,
) -> DataFrame:
    def scan_batch(texts: pa.Array, prior_matches: pa.Array) -> dict:
        return output_fn(_BatchLeaks(automaton.value, texts, prior_matches.to_pylist()))

    return with_batch_columns(
        docs, scan_batch, [sanitize_text(), prior_matches_col], schema
    )


class _BatchLeaks:
    """Leaks found by one automaton in a batch of texts, merged with the ``prior_matches`` from other automata."""

    def __init__(
        self,
        automaton: ItemAutomaton,
        texts: pa.Array,
        prior_matches: Sequence[dict | None] = (),
    ):
        words = Words(texts, ALPHANUMERIC, lower=True)
        is_hit = np.zeros(len(words), bool)
        longest = [0] * len(texts)
        item_ids = [set() for _ in range(len(texts))]
        for idx, prior in enumerate(prior_matches):
            if prior:
                longest[idx], item_ids[idx] = prior["longest_match"], set(
                    prior["item_ids"]
                )
                for span in prior["spans"]:
                    is_hit[
                        words.bounds[idx]
                        + span["first_word"] : words.bounds[idx]
                        + span["last_word"]
                        + 1
                    ] = True

        states, match_lengths = automaton.stream(words)
        for position, length, matched_ids in automaton.windows_in(
            states, match_lengths
        ):
            idx = words.owners[position]
            is_hit[position - length + 1 : position + 1] = True
            longest[idx] = max(longest[idx], match_lengths[position])
            item_ids[idx].update(matched_ids)

        first, last = words.runs_of(is_hit)
        offsets = words.bounds[words.owners[first]]
        spans = {
            "first_word": first - offsets,
            "last_word": last - offsets,
            **words.character_spans(first, last),
        }
        self.n_words = words.counts
        self.n_hit = reduce_groups(is_hit, words.bounds)
        self._spans = to_list_array(np.searchsorted(first, words.bounds), spans)
        self._automaton = automaton
        self._texts = texts
        self._longest = longest
        self._item_ids = item_ids

    def findings(self) -> dict:
        """Return the columns that ``find_leaks`` adds."""
        return {
            "n_words": self.n_words,
            "n_hit": self.n_hit,
            "longest_match": self._longest,
            "item_ids": [sorted(ids) for ids in self._item_ids],
            "spans": self._spans,
        }

    def cut(self, max_hit_share: float) -> dict:
        """Return each text with its leaked spans removed (null if it has none), and whether to keep it.

        A text is kept if it is within ``max_hit_share`` and the removal creates no new leak.
        """
        cleaned_texts = [
            self._without_spans(idx) if n_hit else None
            for idx, n_hit in enumerate(self.n_hit)
        ]
        cleaned_texts = pa.array(cleaned_texts, pa.string())
        has_new_leak = (
            _BatchLeaks(self._automaton, cleaned_texts.fill_null("")).n_hit > 0
        )
        return {
            "remainder": cleaned_texts,
            "kept": (self.n_hit <= max_hit_share * self.n_words) & ~has_new_leak,
        }

    def _without_spans(self, idx: int) -> str:
        text = self._texts[idx].as_py()
        spans = self._spans[idx].as_py()
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        return "\n".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )
