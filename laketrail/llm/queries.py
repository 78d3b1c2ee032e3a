"""Queries that run the operators with default parameters on a folder of Parquet tables.

``documents`` has doc_id, text and lang; ``pages`` has page_id, url and html; ``benchmark`` has
item_id and text; ``labels`` has doc_id and toxic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm import (
    decontamination,
    licenses,
    line_chunks,
    pieces,
    pii,
    quality,
    simhash,
    toxicity,
    warc,
)
from laketrail.llm.vocabularies import load_vocabularies
from laketrail.sources import scratch


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def query_archived_pages(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, by default in a scratch folder, and read back record metadata."""
    archive_path = archive_path or scratch.new_scratch_path(spark)
    warc.write_archive(table(spark, folder, "pages"), archive_path)
    return warc.read_archive(spark, archive_path).drop(
        "url", "payload", "bundle", "frame", "offset"
    )


def query_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability for each subcategory, followed by overall toxicity."""
    docs = table(spark, folder, "documents")
    labeled_df = toxicity.sample_training_data(
        docs, table(spark, folder, "labels"), ["toxic"]
    )
    training_df = toxicity.with_seeded_categories(labeled_df, "toxic")
    chain = toxicity.fit_chain(training_df, [*toxicity.SEED_WORDS, "toxic"])
    return toxicity.score_toxicity(docs, chain)


def query_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the longest match."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def query_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII ``spans`` and a match count for each ``certain`` recognizer.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes the spans from ``certain``
    recognizers, so two scans can be compared regardless of their thresholds. ``max_score`` is 0 if
    there are no spans.
    """

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    certain_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]
    return pii.detect_pii(table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("max_score"),
    )


def query_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id of its near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_ids(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return pieces.encode_documents(
        table(spark, folder, "documents"), pieces.load_model(model_file)
    )


def query_quality_scores(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word counts, tokenizer metrics and ``kept`` flag."""
    return quality.score_quality(
        table(spark, folder, "documents"), load_vocabularies(tokenizer_dir)
    )


def query_deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line chunks that already occur earlier in the corpus from each document."""
    return line_chunks.remove_repeated_chunks(table(spark, folder, "documents"))


def query_license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the match positions of the three literal phrases.

    The base columns summarise detections of kind ``phrase``, whose labels are included even when a
    more specific detection suppresses them.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_detections = F.filter(
        "detections", lambda detection: detection["kind"] == "phrase"
    )
    return licenses.scan_licenses(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrase_detections).cast("long").alias("n_base"),
        F.array_min(phrase_detections["start"]).cast("long").alias("first_word"),
        F.array_max(phrase_detections["start"]).cast("long").alias("last_word"),
        format_labels(phrase_detections["label"]).alias("base_labels"),
        format_labels(F.concat(phrase_detections["label"], F.col("labels"))).alias(
            "labels"
        ),
        "score",
    )
