"""Tables kept as Parquet folders, replaced by writing a new folder and repointing.

Spark cannot overwrite a Parquet folder that the same plan reads: the write
deletes the input first.  So every new state of a table goes to a fresh folder,
and only after that write has committed is a small pointer record added that
names it.  Pointer records are numbered and never rewritten; readers take the
highest.  The pointer also carries table properties, such as named row rules.

A table may be stored in parts (days, or groups of keys).  A write of some parts names
their new folders in the next pointer and keeps those of all other parts, so a small
batch rewrites only what it touches; parts that only grow keep their folders and gain one.

A small batch that touches most parts writes its rows as changes instead: of the rows with one
key, readers take the newest.  Every eighth write of changes also merges the ones before it, and
so on for merged ones, so there are few folders and a row is written again only a few times.

There is one writer per table and no transaction log: a failed write leaves the
previous state current and an orphan folder behind.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.latest import latest_per_key
from strata.sources import smallfiles


class FolderTable:
    """A table at ``root``: data in ``root/data/<id>``, pointers in ``root/pointers``."""

    #: Names the part of a row in writes of parts; it is no column of the table.
    PART = "_part"
    #: The part that holds changes.
    CHANGES = "changes"
    #: So many changes of one size become one of the next size.
    MERGED_CHANGES = 8

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pointers = f"{self.root}/pointers"
        self._known: dict | None = None

    def _latest(self) -> dict | None:
        if self._known is None:
            self._known = self._find_latest()
        # Records are numbered without a gap, so a newer one is found without listing them all.
        while self._known and (text := smallfiles.read_text(self.spark, self._pointer(self._known["n"] + 1))):
            self._known = json.loads(text)
        return self._known

    def _pointer(self, n: int) -> str:
        return f"{self._pointers}/{n:09d}.json"

    def _find_latest(self) -> dict | None:
        numbers = sorted(int(n[:-5]) for n in smallfiles.list_names(self.spark, self._pointers)
                         if n.endswith(".json") and n[:-5].isdigit())
        if not numbers:
            return None
        return json.loads(smallfiles.read_text(self.spark, self._pointer(numbers[-1])))

    def exists(self) -> bool:
        return self._latest() is not None

    def location(self) -> str | None:
        latest = self._latest()
        return latest["location"] if latest else None

    def properties(self) -> dict:
        latest = self._latest()
        return dict(latest.get("properties", {})) if latest else {}

    def schema(self) -> StructType | None:
        latest = self._latest()
        return StructType.fromJson(json.loads(latest["schema"])) if latest else None

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """The current state of the table, or of some of its parts."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"table {self.root} has no committed state")
        schema = StructType.fromJson(json.loads(latest["schema"]))
        stored = latest.get("parts")
        if stored is None:
            return self.spark.read.schema(schema).parquet(latest["location"])
        wanted = {name: found for name, found in stored.items() if parts is None or name in parts}
        if self.CHANGES not in wanted:
            folders = [f for found in wanted.values() for f in found]
            return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        apart = [f for name in latest["apart"] for f in wanted.pop(name, [])]
        rows = self._newest(self._placed([f for found in wanted.values() for f in found]))
        return rows.unionByName(self.spark.read.schema(schema).parquet(*apart)) if apart else rows

    def takes_changes(self) -> bool:
        """Whether the table was written in parts with one row per key."""
        return bool((self._latest() or {}).get("key"))

    def _placed(self, folders: Collection[str]) -> DataFrame:
        """Rows with the file that holds them."""
        return self.spark.read.schema(self.schema()).parquet(*folders).select("*", F.col("_metadata.file_path").alias("_file"))

    def _newest(self, placed: DataFrame) -> DataFrame:
        """One row per key: changes before other rows, then the newest folder."""
        order = [F.contains("_file", F.lit(f"/{self.PART}={self.CHANGES}/")).desc(), F.col("_file").desc()]
        return latest_per_key(placed, [self._latest()["key"]], order).drop("_file")

    def _due(self) -> tuple[int, int]:
        """How many of the newest changes the next write of changes merges, and the size it gets."""
        sizes, merged, size = self._latest().get("sizes") or [], 0, 0
        step = self.MERGED_CHANGES - 1
        while len(sizes) >= merged + step and set(sizes[len(sizes) - merged - step:len(sizes) - merged]) == {size}:
            merged, size = merged + step, size + 1
        return merged, size

    def read_for_changes(self, keys: DataFrame) -> DataFrame:
        """The stored rows that the next changes start from: those of ``keys`` and of the changes it merges.

        ``keys`` has the key column alone.  Rows of parts that stand apart are left out.
        """
        latest = self._latest()
        folders = [f for name, found in latest["parts"].items() if name not in latest["apart"] for f in found]
        merged, _ = self._due()
        older, newer = folders[:len(folders) - merged], folders[len(folders) - merged:]
        pieces = [self._placed(older).join(keys, latest["key"], "left_semi")] if older else []
        pieces += [self._placed(newer)] if newer else []
        return self._newest(reduce(DataFrame.unionByName, pieces))

    def add_changes(self, df: DataFrame, properties: dict | None = None) -> None:
        """Write ``df``, made from ``read_for_changes``, as changes; rows of other parts (column ``_part``) are added to them."""
        latest = self._latest()
        merged, size = self._due()
        written, parts = self._write_parts(df), self.parts()
        kept = parts.pop(self.CHANGES, [])
        sizes = latest.get("sizes") or []
        for name, folder in written.items():
            if name != self.CHANGES:
                parts[name] = [*parts.get(name, []), folder]
        # Changes stand last, oldest first.
        if self.CHANGES in written:
            kept, sizes = [*kept[:len(kept) - merged], written[self.CHANGES]], [*sizes[:len(sizes) - merged], size]
        self._commit(None, df.drop(self.PART).schema, self.properties() if properties is None else properties,
                     parts | ({self.CHANGES: kept} if kept else {}), latest["key"], latest["apart"], sizes)

    def parts(self) -> dict[str, list[str]]:
        """The folders of each part; none for a table that is not stored in parts."""
        return dict((self._latest() or {}).get("parts") or {})

    def _commit(self, location: str | None, schema: StructType, properties: dict,
                parts: dict[str, list[str]] | None = None, key: str | None = None,
                apart: Collection[str] = (), sizes: Collection[int] = ()) -> None:
        n = self._next()
        record = {"n": n, "location": location, "parts": parts, "schema": schema.json(), "properties": properties,
                  "key": key, "apart": list(apart), "sizes": list(sizes)}
        smallfiles.write_text(self.spark, self._pointer(n), json.dumps(record))
        self._known = record

    def _next(self) -> int:
        latest = self._latest()
        return (latest["n"] + 1) if latest else 1

    def _write_parts(self, df: DataFrame) -> dict[str, str]:
        """Write rows by their part into a new folder; returns the folder of each part."""
        folder = f"{self.root}/data/{self._next():09d}-{uuid.uuid4().hex}"
        df.write.mode("error").partitionBy(self.PART).parquet(folder)
        marker = f"{self.PART}="
        return {n[len(marker):]: f"{folder}/{n}" for n in smallfiles.list_names(self.spark, folder) if n.startswith(marker)}

    def replace(self, df: DataFrame, properties: dict | None = None,
                files: int | None = None) -> DataFrame:
        """Write ``df`` as the new state (rows and schema) and return a reader of it."""
        location = f"{self.root}/data/{uuid.uuid4().hex}"
        out = df.coalesce(files) if files else df
        out.write.mode("error").parquet(location)
        props = self.properties() if properties is None else properties
        self._commit(location, df.schema, props)
        return self.spark.read.schema(df.schema).parquet(location)

    def replace_parts(self, df: DataFrame, properties: dict | None = None,
                      growing: Collection[str] = (), whole: bool = False, key: str | None = None) -> list[str]:
        """Write the new rows of every part in ``df`` (column ``_part``); returns their names.

        Other parts stay as they are.  A part in ``growing`` keeps its rows and gains those of ``df``.
        With ``whole``, ``df`` holds all rows of the table, which may not have had parts before; if it
        has one row per ``key``, but for parts in ``growing``, later writes may be changes.
        """
        latest = self._latest() or {}
        if not whole and latest and latest.get("parts") is None:
            raise ValueError(f"table {self.root} is not stored in parts")
        if not whole and self.CHANGES in self.parts():
            raise ValueError(f"table {self.root} holds changes, which are newer than its other parts")
        written = self._write_parts(df)
        parts = {} if whole else self.parts()
        for name, folder in written.items():
            parts[name] = [*(parts.get(name, []) if name in growing else []), folder]
        self._commit(None, df.drop(self.PART).schema, self.properties() if properties is None else properties, parts,
                     key if whole else latest.get("key"), growing if whole else latest.get("apart", ()))
        return list(written)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` unless one exists."""
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema), properties={})

    def set_properties(self, **updates) -> None:
        """Record properties on the current state without rewriting data."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"table {self.root} has no committed state")
        props = dict(latest.get("properties", {}))
        props.update(updates)
        self._commit(latest["location"], StructType.fromJson(json.loads(latest["schema"])), props, latest.get("parts"),
                     latest.get("key"), latest.get("apart", ()), latest.get("sizes", ()))
