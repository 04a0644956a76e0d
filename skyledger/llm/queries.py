"""Queries that run the training-data operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import binary_codes, extraction, mixing, quality, simhash, unigram
from skyledger.llm.kneser_ney import fit_kneser_ney, score_documents
from skyledger.llm.language import fit_language_model
from skyledger.llm.sampling import held_out
from skyledger.runtime import stage
from skyledger.sources.tables import table_path

# The standard mixture. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "science": ("src4", "src5", "src6"),
    "news": ("src7", "src8", "src9", "src10"),
}
MIXTURE = mixing.MixtureConfig(
    weights={
        "domain": {"web": 45, "books": 20, "science": 20, "news": 15},
        "lang": {"en": 50, "de": 20, "fr": 15, "es": 15},
        "source": {},
    },
    corpus_share=0.8,
    max_epochs=2,
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def domain_of(source: Column) -> Column:
    """Map a source to its domain in the standard mixture."""
    cases = (
        F.when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out(4)))
    prediction = model.identify("text").alias("found")
    predictions = documents.select("doc_id", prediction)
    return predictions.select("doc_id", held_out(4).alias("held_out"), "found.*")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of three-word shingles; group within Hamming distance 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model, holding out a seventh of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_kneser_ney(documents.filter(~held_out(7)), order=3)
    return score_documents(documents, model).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each document and report whether its token ids decode to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return unigram.encode_documents(documents, unigram.load_model())


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return binary_codes.nearest_neighbours(
        binary_codes.build_index(embeddings), queries, k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a quarter of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    doc_stats = stage(quality.compute_document_statistics(documents), "statistics")
    model = quality.fit_quality_model(doc_stats, labels.filter(~held_out(4)))
    scored = doc_stats.select(
        "doc_id",
        held_out(4).alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the standard mixture: one row per document occurrence, with leaf and token count."""
    documents = read_corpus_table(spark, data_dir, "documents")
    token_counts = documents.select(
        "doc_id",
        domain_of(F.col("source")).alias("domain"),
        "lang",
        "source",
        mixing.estimate_token_count("text").alias("n_tokens"),
    )
    return mixing.mix_documents(
        stage(token_counts, "counted"), MIXTURE, tokens=F.col("n_tokens")
    )
