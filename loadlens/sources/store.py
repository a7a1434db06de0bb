"""Tables that change together, and only as a whole.

A store is a folder of Parquet tables, each partitioned by UTC date. A run writes its rows to new folders beside the old ones. Which folders
make up each date of each table stands in one small index file, and the last step of a run writes the next index. Whatever stops a run before
that leaves all tables as they were; a reader sees either all of its changes or none.

An existing table can be linked: it becomes part of a table of the store where it lies, and is not copied.
Old folders and indexes are kept, so readers that began earlier can finish. One run at a time may write to a store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DATE_PARTITION = "date_utc"


def on_dates(rows: DataFrame, time_column: str, dates: list) -> DataFrame:
    """Rows of the given UTC dates. Parquet skips row groups outside the range of the dates, and the list cuts what lies between."""
    if not dates:
        return rows.where(F.lit(False))
    first, after = F.lit(min(dates)).cast("timestamp"), F.date_add(F.lit(max(dates)), 1).cast("timestamp")
    moment = F.col(time_column)
    return rows.where((moment >= first) & (moment < after) & F.to_date(moment).isin(dates))


class TableStore:
    """The tables below `path`. Changes are seen by this object at once, and by others after `switch`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._folder = self._hadoop_path(f"{path}/_indexes")
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [x.getPath().getName() for x in self._files.listStatus(self._folder)] if self._files.exists(self._folder) else []
        self.number = max((int(name) for name in names if name.isdigit()), default=0)
        self._tables: dict[str, dict] = {}
        self._batches: dict[str, int] = {}
        if self.number:
            text = spark.read.text(f"{path}/_indexes/{self.number}", wholetext=True).first()[0]
            self._tables, self._batches = json.loads(text)

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def dates(self, table: str) -> list[str]:
        """The UTC dates (yyyy-MM-dd) for which the store holds rows of its own."""
        return sorted(self._tables[table]["dates"])

    def create(self, table: str, schema: StructType, time_column: str) -> None:
        """Begin an empty table, unless there is one."""
        self._tables.setdefault(table, {"schema": schema.json(), "time": time_column, "linked": [], "dates": {}})

    def link(self, table: str, path: str, schema: StructType, time_column: str) -> None:
        self.create(table, schema, time_column)
        self._tables[table]["linked"].append(path)

    def _read_folders(self, table: str, dates: dict[str, list[str]]) -> list[DataFrame]:
        folders = [f"{self.path}/{table}/version={name}/{DATE_PARTITION}={date}" for date in sorted(dates) for name in dates[date]]
        return [self.spark.read.schema(self._schema(table)).parquet(*folders)] if folders else []

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(json.loads(self._tables[table]["schema"]))

    def read(self, table: str, dates: list | None = None) -> DataFrame:
        """All rows of a table, or those of some UTC dates (date objects)."""
        entry = self._tables[table]
        parts = [self.spark.read.schema(self._schema(table)).parquet(path) for path in entry["linked"]]
        own = entry["dates"]
        if dates is not None:
            parts = [on_dates(part, entry["time"], dates) for part in parts]
            own = {date: own[date] for date in map(str, dates) if date in own}
        return self._union(table, parts + self._read_folders(table, own))

    def added(self, table: str, run: str) -> DataFrame:
        """The rows that runs of this name have added."""
        dates = self._tables[table]["dates"] if table in self else {}
        return self._union(table, self._read_folders(table, {d: [v for v in dates[d] if v.split("-")[1] == run] for d in dates}))

    def _union(self, table: str, parts: list[DataFrame]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self._schema(table))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _write(
        self, table: str, rows: DataFrame, time_column: str, cluster_by: list[str], run: str, period: str = "day", dealt: bool = False
    ) -> tuple[str, list[str]]:
        self.create(table, rows.schema, time_column)
        version = f"{self.number + 1}-{run}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{table}/version={version}"
        dated = rows.withColumn(DATE_PARTITION, F.to_date(F.date_trunc(period, time_column)))
        (
            (dated if dealt else dated.hint("rebalance", DATE_PARTITION))
            .sortWithinPartitions(DATE_PARTITION, *cluster_by, time_column)
            .write.partitionBy(DATE_PARTITION)
            .parquet(folder)
        )
        names = [x.getPath().getName() for x in self._files.listStatus(self._hadoop_path(folder))]
        return version, [name.partition("=")[2] for name in names if name.startswith(DATE_PARTITION)]

    def add(
        self, table: str, rows: DataFrame, time_column: str, cluster_by: list[str], run: str = "run", period: str = "day"
    ) -> DataFrame:
        """Add rows, and return them as written. The name of a run holds letters and digits only.

        A small table that is only read as a whole can be partitioned by month or year instead, for fewer files.
        """
        version, dates = self._write(table, rows, time_column, cluster_by, run, period)
        for date in dates:
            self._tables[table]["dates"].setdefault(date, []).append(version)
        return self._union(table, self._read_folders(table, dict.fromkeys(dates, [version])))

    def replace(
        self, table: str, rows: DataFrame, time_column: str, cluster_by: list[str], dates: list | None = None, dealt: bool = False
    ) -> None:
        """Put `rows` in place of everything on the given UTC dates (date objects), or of the whole table.

        `dealt` says that the rows of a date are in few tasks already, which then write them where they are.
        """
        version, written = self._write(table, rows, time_column, cluster_by, "merge", dealt=dealt)
        entry = self._tables[table]
        if dates is None:
            entry |= {"schema": rows.schema.json(), "linked": [], "dates": {}}
        elif entry["linked"]:
            raise ValueError(f"{table} has linked files, which can only be replaced as a whole")
        for date in dates or ():
            entry["dates"].pop(str(date), None)
        entry["dates"] |= dict.fromkeys(written, [version])

    def has_batch(self, stream: str, batch: int) -> bool:
        """Whether a stream has switched to this micro-batch or a later one."""
        return self._batches.get(stream, -1) >= batch

    def switch(self, stream: str | None = None, batch: int = 0) -> None:
        """Make all changes since the last switch visible, at one stroke. A stream also leaves the number of its micro-batch."""
        if stream is not None:
            self._batches[stream] = batch
        target = self._hadoop_path(f"{self.path}/_indexes/{self.number + 1}")
        draft = self._hadoop_path(f"{self.path}/_indexes/draft-{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps([self._tables, self._batches]), "utf-8"))
        out.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another run has changed {self.path} meanwhile; nothing of this run is kept")
        self.number += 1
