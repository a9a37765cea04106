"""Jobs that run each operator with its production settings on a full corpus table.

The corpus directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.alignment import align_tokens, summarise_alignments
from cohortline.llm.decontamination import flag_contaminated
from cohortline.llm.exact_dedup import find_exact_duplicates
from cohortline.llm.filter_audit import audit_filters, evaluate_filters
from cohortline.llm.language_id import identify_languages, train_language_identifier
from cohortline.llm.lm_scoring import score_with_language_model
from cohortline.llm.near_dedup import find_near_duplicates
from cohortline.llm.packing import split_into_pieces, pack_pieces
from cohortline.llm.quality import score_quality, train_quality_classifier
from cohortline.llm.substring_dedup import remove_repeated_passages
from cohortline.llm.tiered_packing import balance_steps, pack_in_tiers
from cohortline.llm.token_counts import count_tokens
from cohortline.llm.token_spans import load_aligner
from cohortline.llm.tokenizing import load_encoder
from cohortline.llm.url_filter import classify_urls
from cohortline.operators.rows import create_local_df

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
TIERED_END_ID = 1
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Maps each audited filter's letter code to its flag column.
AUDITED_FILTERS = {
    "A": "is_short",
    "B": "is_repetitive",
    "C": "is_shouting",
    "D": "has_symbols",
    "E": "is_copy",
}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a row is in the held-out fold. Rows with a null id are always held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return F.coalesce(fold == 0, F.lit(True))


def _with_fold(df: DataFrame, num_folds: int) -> DataFrame:
    return df.select("doc_id", held_out(num_folds).alias("held_out"), *df.columns[1:])


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return their positions and checksums."""
    docs = read_table(spark, corpus_dir, "documents")
    pieces = split_into_pieces(docs, load_encoder(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out fold."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_train = ~held_out(CLASSIFIER_FOLDS)
    classifier = train_quality_classifier(docs.where(is_train), labels.where(is_train))
    scores = _with_fold(score_quality(docs, classifier), CLASSIFIER_FOLDS)
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, corpus_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign every document to an exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_table(spark, corpus_dir, "documents")
    counts = count_tokens(docs, load_encoder(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the matching rule and verdict for every page. Unmatched pages are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, corpus_dir, "pages"), rules)


def contamination_flags(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain text from benchmark items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log-likelihood with a model trained without the held-out fold."""
    docs = read_table(spark, corpus_dir, "documents")
    scores = score_with_language_model(docs, ~held_out(LANGUAGE_MODEL_FOLDS))
    return _with_fold(scores, LANGUAGE_MODEL_FOLDS)


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the long passages that also occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, corpus_dir, "documents"))


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    docs = read_table(spark, corpus_dir, "documents")
    identifier = train_language_identifier(docs.where(~held_out(CLASSIFIER_FOLDS)))
    return _with_fold(identify_languages(docs, identifier), CLASSIFIER_FOLDS)


def tiered_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack pieces into full windows of up to 2048 tokens and assign them to training steps."""
    docs = read_table(spark, corpus_dir, "documents")
    packed = pack_in_tiers(
        docs, load_encoder(BYTE_LEVEL_TOKENIZER), end_id=TIERED_END_ID
    )
    pieces = packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    scheduled = pieces.join(balance_steps(packed), "sequence_id")
    return scheduled.select(*pieces.columns, "step", "device")


def token_alignments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise the token alignment between two tokenizers for every document."""
    aligner = load_aligner(BYTE_LEVEL_TOKENIZER, COUNTING_TOKENIZER)
    return summarise_alignments(
        align_tokens(read_table(spark, corpus_dir, "documents"), aligner)
    )


def filter_interactions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Audit five filters in every order per source, including good and toxic documents removed."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    label_aggs = (
        F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")
    )
    flags_df = evaluate_filters(docs).join(
        labels.groupBy("doc_id").agg(*label_aggs), "doc_id", "left"
    )
    filters = {letter: F.col(flag_col) for letter, flag_col in AUDITED_FILTERS.items()}
    loss_conditions = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filters(flags_df, filters, loss_conditions)
