"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage is a function of (spark, docs, sf_dir) that processes the previous stage's output. All but the
last preserve their input columns. The data directory contains the `documents`, `labels` and `benchmark`
tables. See each stage's operator for how it handles null and empty texts, duplicate rows, extra columns
and empty tables.

    spark-submit corpus_pipeline.py DATA_DIR TOKEN_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from airward.llm import queries
from airward.llm.decontamination import decontaminate
from airward.llm.jaccard import drop_near_duplicates
from airward.llm.mixing import apply_mix
from airward.session import get_session, scratch_tables, materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5. Keep all documents if there are no labels."""
    return queries.fit_classifier(docs, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the matching passages from the rest."""
    return decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark"), length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its ID, to match the source weights. Drop documents with no words."""
    return apply_mix(docs, queries.plan_standard_mix(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Encode all rows into token files, and return each row's location, length and checksum."""
    return queries.write_and_check_tokens(docs, token_dir)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory.

    Token files are written to `token_dir`, which defaults to a new directory under spark.checkpoint.dir.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in filters:
            docs = store(stage(spark, docs, sf_dir))
        return materialize_as_parquet(encode(spark, docs, sf_dir, token_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("token_dir", help="a new folder for the token files")
    args = parser.parse_args()
    token_index_df = run(get_session("corpus pipeline"), args.data_dir, args.token_dir)
    token_index_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
