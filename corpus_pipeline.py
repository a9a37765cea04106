"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the corpus folder. All but the last are
filters that preserve the input schema and values, and all return no rows for an empty input. Texts
of any length are processed without truncation, using at most about 20 bytes of memory per byte
of text.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortline.llm.decontamination import drop_contaminated
from cohortline.llm.exact_dedup import drop_exact_duplicates
from cohortline.llm.jobs import PACKING_TOKENIZER, read_table
from cohortline.llm.language_id import filter_by_language, train_language_identifier
from cohortline.llm.near_dedup import drop_near_duplicates
from cohortline.llm.packing import split_into_pieces, pack_pieces
from cohortline.llm.tokenizing import load_encoder
from cohortline.sources.storage import create_scratch_folder, scratch_stage, store_in


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the labelled languages.

    Texts that are null or have no letters are dropped; if there are no ``lang`` labels to train on,
    nothing else is. A row's own ``lang``, null or not, does not determine whether it is kept.
    """
    return filter_by_language(docs, train_language_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are kept once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Texts without words form one cluster, null ids sort last, and identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item in the corpus's ``benchmark`` table.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its pieces with their token ids and sequence positions.

    Null or empty text yields only the end token. Duplicate rows and null ids are packed as is.
    """
    return pack_pieces(split_into_pieces(docs, load_encoder(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the packed pieces.

    Each stage's output is written as Parquet to shared scratch space and deleted as soon as the
    next stage's output is written. A stage's intermediate tables are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_stage():
            docs = store_in(folder, stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
