"""Production settings shared by the predefined plans and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from wordtide.llm import mixing, quality_classifier, toxicity
from wordtide.llm.documents import Corpus
from wordtide.llm.tokens import Encoding
from wordtide.llm.training import is_in_fold
from wordtide.operators.running import running_sum
from wordtide.storage import materialize

# (number of folds, index of the fold held out for evaluation) for each classifier.
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (5, 0)

# Round-robin source weights, total budget as a multiple of the corpus size, and maximum epochs.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on the corpus labels, excluding the holdout fold."""
    corpus = Corpus(spark, data_dir)
    labels = corpus.table("labels").filter(~is_in_fold(*QUALITY_HOLDOUT))
    return quality_classifier.fit_quality_model(corpus.table("documents"), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the corpus labels, excluding the holdout fold."""
    corpus = Corpus(spark, data_dir)
    labels = corpus.table("labels").filter(~is_in_fold(*TOXICITY_HOLDOUT))
    return toxicity.fit_toxicity_model(corpus.table("documents"), labels)


def build_weighted_mix(documents: DataFrame) -> mixing.MixResult:
    """Mix sources by word count, assigning weights round-robin in code point order (nulls last)."""
    sized_docs = mixing.compute_document_sizes(documents)
    sources = materialize(
        sized_docs.groupBy("source").agg(F.sum("size").alias("words")), "sources"
    )
    (total_words,) = sources.agg(zeroifnull(F.sum("words"))).first()
    with_null_flag = sources.withColumn("unnamed", col("source").isNull())
    ranked = running_sum(with_null_flag, [], ["unnamed", "source"], lit(1), "rank")
    weight = lit(list(SOURCE_WEIGHTS))[(col("rank") - 1) % len(SOURCE_WEIGHTS)]
    return mixing.mix_sources(
        sized_docs,
        ranked.withColumn("weight", weight),
        MIX_BUDGET * total_words,
        MIX_EPOCHS,
    )


def word_encoding() -> Encoding:
    """Return the word-level BPE encoding, which lowercases text and drops whitespace."""
    return Encoding.named(TOKENIZER_FILE, EOS_TOKEN_ID, ignores_spacing=True)
