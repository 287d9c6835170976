"""Convert raw documents to token files: filter toxicity, deduplicate, decontaminate, mix sources, and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory of
corpus tables. All stages but the last preserve the schema of `docs`.

Usage: `spark-submit corpus_pipeline.py TABLES OUTPUT`
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from staymix.llm.corpus import read_corpus_table
from staymix.llm.decontamination import decontaminate
from staymix.llm.mixing import mix_sources
from staymix.llm.ngram_join import remove_near_duplicates
from staymix.llm.tasks import SLICE_BYTES
from staymix.llm.token_files import round_trip_token_files
from staymix.llm.toxicity import corpus_toxicity_model, remove_toxic_documents
from staymix.sources.scratch import new_scratch_path, store_and_release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels."""
    return remove_toxic_documents(docs, corpus_toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates (word 5-gram Jaccard similarity of at least 0.8)."""
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source in proportion to the square root of its size in bytes, then shuffle."""
    return mix_sources(docs, numbered=False)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files to the new directory `output` (default: a scratch path) and return their contents per row.

    Input order is preserved, because sorting by id would undo the shuffle and make copies of a document adjacent.
    Slices are kept small because the earlier stages have already grown the executor heaps to their maximum size.
    """
    return round_trip_token_files(
        docs,
        output or new_scratch_path(spark, "tokens"),
        order=(),
        slice_bytes=SLICE_BYTES,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    for name, stage in preprocessing_stages:
        docs = store_and_release(stage(spark, docs, sf_dir), name)
    return (
        final_stage(spark, docs, sf_dir)
        if output is None
        else final_stage(spark, docs, sf_dir, output)
    )


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    result_df = run(SparkSession.builder.getOrCreate(), args.tables, args.output)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
