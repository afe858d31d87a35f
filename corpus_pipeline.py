"""From raw documents to packed training sequences: clean, de-duplicate, mask and pack.

Each stage takes (spark, docs, folder of input tables) and returns a table; all but the last
return the columns of ``documents``. Between stages the documents lie in Parquet tables in the
shared folder, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm.corpus import documents, stored, tokenizer_file
from gaugeworks.llm.exact import drop_exact_copies
from gaugeworks.llm.jaccard import drop_similar
from gaugeworks.llm.packing import BYTE_BPE, pack_documents
from gaugeworks.llm.personal import mask_personal
from gaugeworks.llm.quality import clean_documents


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that are no prose, and documents that lose too much or fail at once."""
    return clean_documents(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def similar_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return drop_similar(docs)


def personal_masks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mask in the place of personal data and secrets."""
    return mask_personal(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack_documents(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("similar dedup", similar_dedup),
    ("personal data", personal_masks),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
