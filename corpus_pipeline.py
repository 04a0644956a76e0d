"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` schema and ignore extra columns. Empty input produces
empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import language, mixing, quality, simhash, unigram
from skyledger.llm.queries import MIXTURE, domain_of, read_corpus_table
from skyledger.runtime import scratch_folder, scratch_scope
from skyledger.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a size.

    Spark's default size keeps several copies of a large batch off-heap without improving speed.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "2m")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop the documents it rejects.

    Null and blank texts are always dropped. If there are no labels, all other documents are kept.
    """
    _use_small_batches(spark)
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = quality.fit_quality_model(quality.compute_document_statistics(docs), labels)
    return quality.filter_by_quality(docs.select(*DOCUMENT_COLUMNS), model)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the corpus and drop documents with no confident match.

    Texts with no letters are dropped. Classification uses only the text, so a null ``lang`` does
    not exclude a document, and ``lang`` is passed through unchanged.
    """
    _use_small_batches(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest ID per near-duplicate group."""
    _use_small_batches(spark)
    docs = docs.select(*DOCUMENT_COLUMNS)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture, capped at one epoch to avoid reintroducing duplicates.

    A null ``lang`` or ``source`` forms a separate group with the default weight.
    """
    tagged = docs.select(*DOCUMENT_COLUMNS, domain_of(F.col("source")).alias("domain"))
    return mixing.mix_documents(tagged, replace(MIXTURE, max_epochs=1)).select(
        *DOCUMENT_COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs and verify the round trip. Null texts produce no tokens."""
    _use_small_batches(spark)
    return unigram.encode_documents(docs, unigram.load_model())


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each stage's output as Parquet."""
    return run_with_checkpoints(spark, sf_dir, scratch_folder(spark, "pipeline"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage's output to ``work_dir/<stage name>``.

    Output is renamed into place only when complete, and checkpointed stages are skipped, so the
    same call resumes after a crash. Use a different ``work_dir`` for different input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        checkpoint_path = f"{work_dir}/{name}"
        if not files.exists(spark, checkpoint_path):
            staging_dir = files.WorkFolder(spark, work_dir, "_unfinished-")
            with scratch_scope(), staging_dir.discarded_on_error():
                transform(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.rename(checkpoint_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs
