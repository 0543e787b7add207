"""Queries that run each corpus operator with its production settings on the full tables in a corpus directory.

Large outputs are reduced to digests, so each result is a compact report that can be compared with another system's.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import create_local_dataframe
from airshed.llm.co_training import fit_quality_model
from airshed.llm.columns import assign_fold
from airshed.llm.decontamination import find_leaks
from airshed.llm.license_templates import COMMON_NAMES, TEMPLATES
from airshed.llm.licenses import distinct_labels, scan_licenses
from airshed.llm.quality_rules import fit_line_model
from airshed.llm.sentence_pieces import round_trip
from airshed.llm.sharding import assign_shards, record_size
from airshed.llm.simhash import near_duplicate_groups
from airshed.llm.suffix_tree_lm import fit_suffix_tree
from airshed.llm.tables import read_corpus_table, split_by_label
from airshed.llm.toxicity import fit_toxicity_model
from airshed.llm.url_filters import (
    default_patterns,
    apply_url_rules,
    compile_site_rules,
)
from airshed.workspace import materialize

N_SHARDS = 24

# The crawl's site policy as (host, path, verdict) rules.
SITE_POLICY = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning the token count and digests of both outputs."""
    return round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        _hash_string_array(F.col("token_ids").cast("array<string>")).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a probabilistic suffix tree trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    scores = fit_suffix_tree(docs.filter(~held_out), keep_scores=True).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier co-trained on four of five label folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        *split_by_label(docs, _read_training_labels(spark, data_dir), "quality")
    )
    scored = model.score(docs)
    return scored.select(
        "doc_id",
        _is_held_out(),
        "score",
        _predicted_label(),
        "kept",
        "text_score",
        "page_score",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, ordered by id, to 24 shards of nearly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", record_size().alias("size"), checksum
    )
    # Materialize first so that sampling for range partition boundaries does not rescan the texts.
    sharded = assign_shards(
        materialize(records, "record-sizes"),
        N_SHARDS,
        F.col("size"),
        ["doc_id", "text_crc32"],
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document mentions. The ``base`` metrics cover only the four common names."""
    common_ids = [TEMPLATES.index(name) for name in COMMON_NAMES]
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(common_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").cast("bigint").alias("first_word"),
        F.array_max("base.first_word").cast("bigint").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share and quality filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return (
        fit_line_model(docs)
        .judge(docs)
        .select("doc_id", *count_columns, "base_failed", "kept", "content_share")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a model trained on four of five label folds."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled, _ = split_by_label(docs, _read_training_labels(spark, data_dir), "toxic")
    scored = fit_toxicity_model(labelled).score(docs)
    return scored.select("doc_id", _is_held_out(), "score", _predicted_label(), "spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, with a digest of the matched item ids."""
    leaks = find_leaks(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _hash_string_array(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site policy, falling back to the default patterns if no site rule matches."""
    policy = compile_site_rules(
        create_local_dataframe(
            spark, SITE_POLICY, "host string, path string, verdict string"
        )
    )
    results = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        policy.unionByName(default_patterns(spark)),
    )
    return results.select("page_id", "host", "path", "rule", "verdict", "pattern")


def _is_held_out() -> Column:
    return assign_fold("doc_id", 5).eqNullSafe(0).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def _hash_string_array(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
