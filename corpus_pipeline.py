"""Clean raw documents and tokenize them into a training corpus.

Each stage consumes the full output of the previous one. All stages but the last preserve their
input columns, including extra ones; the last returns each document's token ids. The first stage
drops rows with null or empty text, the third drops duplicate rows, and nulls in other columns pass
through. Empty input gives empty output. See each operator's docstring for its standalone behavior.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from laketrail.llm import decontamination, line_chunks, pieces, quality, simhash
from laketrail.llm.queries import table
from laketrail.llm.vocabularies import load_vocabularies
from laketrail.session import build_session
from laketrail.sources.scratch import discard, materialize, scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with no words."""
    return quality.drop_low_quality(docs, load_vocabularies())


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, and drop documents with nothing left.

    ``n_chars`` is updated when a text is shortened. Null and empty texts pass through unchanged.
    """
    return line_chunks.drop_repeated_chunks(docs, length_column="n_chars")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with a round-trip check. Null and empty texts have no tokens."""
    return pieces.encode_documents(docs, pieces.load_model())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = table(spark, sf_dir, "documents")
    stale_dfs = []
    *filter_stages, final_stage = [stage for _, stage in STAGES]
    for stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
        discard(*stale_dfs)
        stale_dfs = [docs]
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, write its output, and clean up its scratch tables."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    with scope():
        run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
