"""Access to the marketplace's input tables by short name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.errors import MissingInputError
from marketgrain.session import map_concurrently, configure_session
from marketgrain.sources.csv_files import read_csv
from marketgrain.sources.files import exists, list_data_files
from marketgrain.sources.schemas import (
    FILE_STEMS,
    INPUT_SCHEMAS,
    SOURCE_SCHEMAS,
    to_ddl,
)
from marketgrain.sources.scratch import COMPACT_CODEC, materialize

FORMATS = ("parquet", "csv")


class LazyTables:
    """Named DataFrames, loaded on first attribute or key access so that a job opens only the tables it uses."""

    names: Collection[str] = ()

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = configure_session(spark)
        self._open_table = open_table
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = self._open_table(name)
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._frames[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise AttributeError(name)
        return self[name]


class Sources(LazyTables):
    """Typed input tables: the nine sources, the ``order_updates`` feed and the two raw CSV record feeds."""

    names = tuple(INPUT_SCHEMAS)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: SourceFolder | str) -> Sources:
        """Load inputs lazily from a folder. A string path implies Parquet with the default file names."""
        folder = SourceFolder(folder) if isinstance(folder, str) else folder
        return cls(spark, lambda name: folder.read(spark, name))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]
    ) -> Sources:
        """Wrap existing DataFrames, such as catalog tables. They must have the declared columns."""

        def get_table(name: str) -> DataFrame:
            if name not in dataframes:
                raise MissingInputError(f"Missing sources: {name}")
            return dataframes[name]

        return cls(spark, get_table)


@dataclass(frozen=True)
class SourceFolder:
    """Input location and format. Each input is a file or a folder; ``file_names`` overrides the default names."""

    path: str
    format: str = "parquet"
    file_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown source format {self.format!r}; choose from {', '.join(FORMATS)}"
            )
        if unknown := sorted(set(self.file_names) - set(INPUT_SCHEMAS)):
            raise ValueError(
                f"Unknown inputs: {', '.join(unknown)}. Choose from: {', '.join(INPUT_SCHEMAS)}"
            )

    def location(self, name: str) -> str:
        """Return the path of an input."""
        file_name = self.file_names.get(name, f"{FILE_STEMS[name]}.{self.format}")
        return f"{self.path}/{file_name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input with its declared schema."""
        self.require(spark, [name])
        if self.format == "csv":
            return read_csv(spark, self.location(name), INPUT_SCHEMAS[name])
        return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
            self.location(name)
        )

    def require(
        self, spark: SparkSession, names: Iterable[str] = SOURCE_SCHEMAS
    ) -> None:
        """Check that the sources exist, raising a single ``MissingInputError`` that lists all missing ones."""
        missing = [
            f"{name} ({self.location(name)})"
            for name in names
            if not exists(spark, self.location(name))
        ]
        if missing:
            raise MissingInputError(f"Missing sources: {', '.join(missing)}")

    def load(self, spark: SparkSession) -> Sources:
        """Load all nine sources for repeated scans. CSV is parsed once and materialized as scratch tables."""
        self.require(spark)
        if self.format == "parquet":
            return Sources.from_folder(spark, self)

        def materialize_source(name: str) -> DataFrame:
            return materialize(self.read(spark, name), name, COMPACT_CODEC)

        return Sources.from_frames(
            spark, map_concurrently(spark, materialize_source, SOURCE_SCHEMAS)
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a file metadata fingerprint that changes when a source file is added, removed or rewritten."""
        self.require(spark)
        files_df = list_data_files(
            spark, [self.location(name) for name in SOURCE_SCHEMAS]
        )
        count, digest = files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count}:{digest}"
