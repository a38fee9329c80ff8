"""Corpus table schemas, loading helpers and conventions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from crewledger.errors import ConfigurationError
from crewledger.sources.guard import loading
from crewledger.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns in ``TABLES``."""
    path = table_path(data_dir, name)
    with loading(path):
        return spark.read.parquet(path)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, never trained on. False for a null ID."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(folder, name)
