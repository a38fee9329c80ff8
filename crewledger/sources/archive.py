"""The ``extract_files`` table, which archives every CSV file received from a branch office.

Archived files are addressed by path: ``staffing/extract_files.parquet#projects`` is a folder
and ``staffing/extract_files.parquet#projects/north.csv`` is a file in it. They are read in place,
which avoids listing or copying millions of small files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger import schemas
from crewledger.errors import LoadError
from crewledger.sources.guard import loading

_SUFFIX = ".parquet"
_ARCHIVE_MARKER = f"{_SUFFIX}#"


def archive_path(data_dir: str, member: str) -> str:
    """Return the path of a ``folder`` or ``folder/file`` in the archive under ``data_dir``."""
    return f"{data_dir}/extract_files{_ARCHIVE_MARKER}{member}"


def is_archive_path(path: str) -> bool:
    """Return whether ``path`` points into an archive."""
    return _ARCHIVE_MARKER in path


def archived_files(extract_files: DataFrame, member: str) -> DataFrame:
    """Filter the archive to a ``folder`` or ``folder/file``. The result may be empty."""
    folder, _, file_name = member.partition("/")
    files = extract_files.filter(col("folder") == folder)
    return files.filter(col("file_name") == file_name) if file_name else files


def load_archived(spark: SparkSession, path: str) -> DataFrame:
    """Load the archived files at ``path``. Raises ``LoadError`` if there are none."""
    base_path, _, member = path.partition(_ARCHIVE_MARKER)
    with loading(path):
        archive = spark.read.schema(schemas.TABLES["extract_files"]).parquet(
            base_path + _SUFFIX
        )
        files = archived_files(archive, member)
        if files.isEmpty():
            raise LoadError(path, "the archive holds no such file or folder")
    return files
