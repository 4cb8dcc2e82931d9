"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output and the corpus directory, which holds
the labelled documents used to train the two classifiers. All stages except the last preserve their
input columns, regardless of name. Null text is treated as empty, a null id or source is treated as
a regular value, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm import recipe
from wordtide.llm.documents import Corpus
from wordtide.llm.packing import assemble_sequences, pack_documents
from wordtide.llm.quality_classifier import filter_by_quality
from wordtide.llm.simhash import drop_near_duplicates
from wordtide.llm.toxicity import drop_toxic
from wordtide.session import build_session
from wordtide.storage import ScratchFolder


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Documents with no words are dropped."""
    return filter_by_quality(docs, recipe.train_quality_model(spark, corpus_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents likely to contain a toxic sentence. Documents with no words are kept."""
    return drop_toxic(docs, recipe.train_toxicity_model(spark, corpus_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return recipe.build_weighted_mix(docs).take(docs)


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its token ids and position in a sequence."""
    return pack_documents(docs, recipe.word_encoding())


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output as Parquet for the next stage to read."""
    docs = Corpus(spark, corpus_dir).spread("documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ScratchFolder(spark, name)
        stage(spark, docs, corpus_dir).write.parquet(f"{stage_dir.path}/rows")
        if previous_dir is not None:
            previous_dir.discard()
        docs = spark.read.parquet(f"{stage_dir.path}/rows")
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.corpus)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
