"""A keyed table kept in a folder, changed by idempotent versioned merges.

Rows are spread over ``buckets`` by a hash of the key (or by a caller's
bucket expression, such as a time range).  A merge rewrites only the buckets
its updates touch, into a new folder ``v=<version>-<uuid>/_bucket=<b>``, and
then writes the manifest ``_manifests/<version>.json`` naming, for every
bucket, the folder holding its current files.  Nothing is ever deleted.  The manifest is the commit: readers only follow
committed manifests, so files of an unfinished merge are never read, and
committing a version that exists already does nothing, which makes a
replayed micro-batch (same batch id) harmless.  Paths go through the Hadoop
file system of the session, so the folder can live on any shared store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: str | None = None,
        deleted: str | None = None,
        buckets: int = 16,
        bucket_by: Column | None = None,
    ):
        """``order`` (optional) makes the row with the largest order value per key win
        instead of the incoming one; ``deleted`` (optional) names a boolean column
        marking deletions, kept as tombstones; ``bucket_by`` (optional) replaces the
        key hash as the bucket of a row (it must depend on the key only)."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = order
        self.deleted = deleted
        self.buckets = buckets
        self.bucket_by = bucket_by
        jvm = spark.sparkContext._jvm
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(conf)

    # -------------------------------------------------------------- files

    def _p(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{rel}")

    def versions(self) -> list[int]:
        d = self._p("_manifests")
        if not self._fs.exists(d):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json"))

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def _manifest(self, version: int) -> dict:
        stream = self._fs.open(self._p(f"_manifests/{version}.json"))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def _write_manifest(self, version: int, manifest: dict) -> None:
        self._fs.mkdirs(self._p("_manifests"))
        tmp = self._p(f"_manifests/.{version}.json.tmp")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(manifest).encode("utf-8")))
        finally:
            out.close()
        self._fs.rename(tmp, self._p(f"_manifests/{version}.json"))

    def _read_buckets(self, manifest: dict, only: set[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(manifest["schema"]))
        paths = [
            f"{self.path}/{folder}/{BUCKET}={b}"
            for b, folder in sorted(manifest["buckets"].items(), key=lambda kv: int(kv[0]))
            if only is None or int(b) in only
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -------------------------------------------------------------- reads

    def read_all(self, version: int | None = None) -> DataFrame | None:
        """The stored rows of a version (tombstones included), or None if there is none."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        return self._read_buckets(self._manifest(v))

    def read(self, version: int | None = None) -> DataFrame | None:
        """Live rows of a version (tombstones removed, marker column dropped)."""
        df = self.read_all(version)
        if df is None or self.deleted is None:
            return df
        return df.where(~F.col(self.deleted)).drop(self.deleted)

    # -------------------------------------------------------------- writes

    def _bucket(self) -> Column:
        if self.bucket_by is not None:
            return self.bucket_by
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets))

    def _store(self, rows: DataFrame, version: int, base: dict | None, touched: set[int] | None) -> None:
        folder = f"v={version}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        written_dir = self._p(folder)
        written = set()
        if self._fs.exists(written_dir):
            for st in self._fs.listStatus(written_dir):
                name = st.getPath().getName()
                if name.startswith(f"{BUCKET}="):
                    written.add(int(name.split("=", 1)[1]))
        buckets = {} if base is None else dict(base["buckets"])
        for b in touched if touched is not None else set(map(int, buckets)):
            buckets.pop(str(b), None)
        for b in written:
            buckets[str(b)] = folder
        schema = rows.drop(BUCKET).schema.json()
        self._write_manifest(version, {"schema": schema, "buckets": buckets})

    def commit(self, df: DataFrame, version: int) -> bool:
        """Replace the whole table with ``df`` as ``version``; False if it exists already."""
        if version in self.versions():
            return False
        self._store(df.withColumn(BUCKET, self._bucket()), version, None, None)
        return True

    def merge(self, updates: DataFrame, version: int, deletes: DataFrame | None = None) -> bool:
        """Commit the previous version merged with ``updates`` as ``version``.

        Without ``order`` an incoming row replaces the stored row of its key
        and keys listed in ``deletes`` are removed; with ``order`` the row
        with the largest order value per key is kept, stored or incoming.
        Only the buckets holding touched keys are rewritten.
        """
        if version in self.versions():
            return False
        prev = self.latest(before=version)
        if prev is None:
            rows = updates if deletes is None else updates.join(deletes.select(*self.keys), self.keys, "left_anti")
            return self.commit(rows, version)
        updates = updates.withColumn(BUCKET, self._bucket()).persist()  # read more than once, and maybe the output of a whole batch
        try:
            return self._merge(updates, version, self._manifest(prev), deletes)
        finally:
            updates.unpersist()

    def _merge(self, updates: DataFrame, version: int, manifest: dict, deletes: DataFrame | None) -> bool:
        touched_keys = updates.select(*self.keys, BUCKET)
        if deletes is not None:
            touched_keys = touched_keys.unionByName(deletes.select(*self.keys).withColumn(BUCKET, self._bucket()))
        # The set of touched buckets is bounded by the bucket count.
        touched = {r[0] for r in touched_keys.select(BUCKET).distinct().collect()}
        base = self._read_buckets(manifest, touched).withColumn(BUCKET, self._bucket())
        if self.order is None:
            kept = base.join(touched_keys.select(*self.keys).distinct(), on=self.keys, how="left_anti")
            merged = kept.unionByName(updates.select(*base.columns))
        else:
            both = base.unionByName(updates.select(*base.columns))
            payload = [c for c in base.columns if c not in self.keys]
            last = F.max_by(F.struct(*payload), F.col(self.order))
            merged = both.groupBy(*self.keys).agg(last.alias("_last")).select(*self.keys, "_last.*")
        self._store(merged, version, manifest, touched)
        return True
