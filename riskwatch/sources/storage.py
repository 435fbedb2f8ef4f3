"""File system access and versioned storage for job outputs.

Outputs are never overwritten or deleted. Each publish attempt writes to a new numbered
folder and adds a completion marker last; readers only see marked folders. An interrupted job
therefore leaves earlier outputs intact, on object stores as well as on HDFS.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskwatch.errors import MissingInputError
from riskwatch.session import get_checkpoint_dir

logger = logging.getLogger(__name__)

# A CSV dialect in which every value survives a round trip, line breaks and padding included.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_RUN_PREFIX = "run="
_FINISHED = "_FINISHED-"


@dataclass(frozen=True)
class Location:
    """A file or folder on a file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def _hadoop(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        fs, path = (self / pattern)._hadoop()
        depth = pattern.count("/") + 1
        full_paths = [
            status.getPath().toString() for status in fs.globStatus(path) or ()
        ]
        return ["/".join(full_path.split("/")[-depth:]) for full_path in full_paths]

    def write_lines(self, lines: Iterable[str]) -> None:
        """Create a small text file; fails if it exists."""
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write("".join(f"{line}\n" for line in lines).encode())
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Create a small JSON file; fails if it exists."""
        self.write_lines(
            [json.dumps(document, indent=2, ensure_ascii=False, default=str)]
        )

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_table(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a new Parquet table and read it back to avoid recomputing ``df``."""
        df.write.parquet(self.path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def read_table(self) -> DataFrame:
        """Read the Parquet table at this path."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            raise MissingInputError(f"No Parquet files in {self.path}") from exc

    def write_csv(self, df: DataFrame) -> DataFrame:
        """Write a new folder of CSV files, each with a header, and read it back."""
        df.write.options(**CSV_OPTIONS, quoteAll="true").csv(self.path)
        reader = self.spark.read.options(
            **CSV_OPTIONS, enforceSchema="false", mode="FAILFAST"
        )
        return reader.schema(df.schema).csv(self.path)


def resolve_workspace(spark: SparkSession, output: str | None) -> Location:
    """Return the job's workspace: ``output``, or a new folder under the checkpoint directory."""
    if output is None:
        return (
            Location(spark, get_checkpoint_dir(spark)) / f"workspace-{uuid.uuid4().hex}"
        )
    return Location(spark, str(output))


class Run(NamedTuple):
    """A finished output version. Its idempotency key identifies the inputs so a retry finds it."""

    number: int
    key: str
    folder: Location


class VersionedOutput:
    """The successive versions of one output, stored in ``root/run=000001`` and so on.

    The root is listed once. After that only the latest runs are checked, so a stream that
    publishes every few minutes does not slow down as runs accumulate.
    """

    def __init__(self, root: Location):
        self.root = root
        self._numbers: list[int] | None = None

    def _folder(self, number: int) -> Location:
        return self.root / f"{_RUN_PREFIX}{number:06d}"

    def _begun(self) -> list[int]:
        """Return all run numbers, finished or not, in ascending order after a sentinel 0."""
        if self._numbers is None:
            names = self.root.matches(f"{_RUN_PREFIX}*")
            self._numbers = [
                0,
                *sorted(int(name.removeprefix(_RUN_PREFIX)) for name in names),
            ]
        while self._folder(self._numbers[-1] + 1).exists():
            self._numbers.append(self._numbers[-1] + 1)
        return self._numbers

    def newest_first(self) -> Iterator[Run]:
        """Lazily yield the finished runs, newest first."""
        for number in reversed(self._begun()):
            for marker in self._folder(number).matches(f"{_FINISHED}*"):
                yield Run(
                    number,
                    unquote(marker.removeprefix(_FINISHED)),
                    self._folder(number),
                )

    def newest(self) -> Run | None:
        """Return the latest finished run, or None."""
        return next(self.newest_first(), None)

    def latest(self) -> Location:
        """Return the folder of the latest finished run, or raise ``MissingInputError``."""
        if run := self.newest():
            return run.folder
        raise MissingInputError(f"No finished run in {self.root}")

    def find(self, key: str) -> Location | None:
        """Return the folder of the latest finished run with this key, or None."""
        return next((run.folder for run in self.newest_first() if run.key == key), None)

    @contextmanager
    def publish(self, key: str = "") -> Iterator[Location]:
        """Yield a new run folder that becomes visible to readers only once the block succeeds."""
        folder = self._folder(self._begun()[-1] + 1)
        # File creation is exclusive, so if two writers pick the same run number, one fails here.
        (folder / "_STARTED").write_lines([])
        yield folder
        (folder / f"{_FINISHED}{quote(key, safe='')}").write_lines([])
        logger.info("Published %s", folder)

    def publish_once(
        self, key: str, write_fn: Callable[[Location], object]
    ) -> Location:
        """Return the run folder for ``key``, calling ``write_fn`` only if none has finished yet."""
        if not (folder := self.find(key)):
            with self.publish(key) as folder:
                write_fn(folder)
        return folder

    def publish_batch(
        self, batch_key: str, write_fn: Callable[[Location], object]
    ) -> None:
        """Publish a micro-batch unless it is a replay. Only the latest batch can be replayed."""
        latest_run = self.newest()
        if not latest_run or latest_run.key != batch_key:
            with self.publish(batch_key) as folder:
                write_fn(folder)


@contextmanager
def publication(
    spark: SparkSession, output: str | None, name: str
) -> Iterator[Location]:
    """Yield a new run folder for ``name`` in the workspace ``output`` and publish it on success."""
    with VersionedOutput(resolve_workspace(spark, output) / name).publish() as folder:
        yield folder
