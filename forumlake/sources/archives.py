"""Unpacking dump archives into dump lines on the executors.

A site's dump arrives as one archive of XML files. ``archive_lines`` turns a
set of archives into the ``dump_rows`` shape (``archive_name, member,
line_no, line``) that the ingest reads, so unpacking needs no local staging
disk on the driver.

Only archive paths are listed on the driver (the binary-file source with its
content column pruned); the bytes are read by the tasks themselves through
Arrow's file systems, so any storage the cluster mounts works and no file
passes through the driver. Zip members are compressed one by one, so each
member is decompressed in its own task; a tar stream cannot be split, so each
of those archives is one task, streamed in batches of lines.

``packed_lines`` reads archives that a table holds as bytes, one per row.
"""

from __future__ import annotations

import io
import logging
import lzma
import tarfile
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

LINES_SCHEMA = "archive_name string, member string, line_no bigint, line string"
MEMBERS_SCHEMA = "path string, archive_name string, member string"

# Lines per Arrow batch handed back to Spark.
BATCH_LINES = 50_000


def archive_name_of(path: str) -> str:
    """The site name of an archive: its file name up to the first dot."""
    return path.rstrip("/").rsplit("/", 1)[-1].split(".", 1)[0]


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _lines(archive: str, member: str, stream) -> Iterator[pd.DataFrame]:
    """Split a member's bytes at line feeds, in batches of lines numbered from 1.

    All else stays in the lines, carriage returns and a byte-order mark too.
    """
    text = io.TextIOWrapper(stream, encoding="utf-8", newline="\n")
    batch, n = [], 0
    for raw in text:
        n += 1
        batch.append(raw[:-1] if raw.endswith("\n") else raw)
        if len(batch) >= BATCH_LINES:
            yield _frame(archive, member, n - len(batch) + 1, batch)
            batch = []
    if batch:
        yield _frame(archive, member, n - len(batch) + 1, batch)


def _frame(archive: str, member: str, first: int, lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame({
        "archive_name": archive,
        "member": member,
        "line_no": range(first, first + len(lines)),
        "line": lines,
    })


def _kind(path: str) -> str:
    lower = path.lower()
    if lower.endswith(".zip"):
        return "zip"
    if lower.endswith((".tar", ".tar.gz", ".tgz", ".tar.bz2", ".tar.xz")):
        return "tar"
    raise ValueError(f"unknown archive format: {path}")


def _tar_files(archive: tarfile.TarFile) -> Iterator[tarfile.TarInfo]:
    """Files of a tar archive; fails at its end if the archive is cut short or damaged.

    ``tarfile`` takes a later header that it can't read for the end. A whole
    archive has a block of zeros there.
    """
    for info in archive:
        if info.isfile():
            yield info
    archive.fileobj.seek(archive.offset)
    if archive.fileobj.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError(f"no end of archive at byte {archive.offset}")


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            if _kind(path) == "zip":
                with _open(path) as f, zipfile.ZipFile(f) as z:
                    rows += [(path, archive_name_of(path), i.filename)
                             for i in z.infolist() if not i.is_dir()]
            else:
                rows.append((path, archive_name_of(path), None))
        yield pd.DataFrame(rows, columns=["path", "archive_name", "member"])


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, archive, member in pdf.itertuples(index=False, name=None):
            kind = _kind(path)
            if kind == "zip":
                with _open(path) as f, zipfile.ZipFile(f) as z, z.open(member) as m:
                    yield from _lines(archive, member, m)
            else:
                with _open(path) as f, tarfile.open(fileobj=f, mode="r:*") as t:
                    for info in _tar_files(t):
                        yield from _lines(archive, info.name.rsplit("/", 1)[-1], t.extractfile(info))


def archive_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of every member of the archives at ``paths`` (globs allowed)."""
    listed = spark.read.format("binaryFile").load(paths).select("path")
    members = listed.mapInPandas(_list_members, MEMBERS_SCHEMA)
    spread = members.repartition(F.col("path"), F.col("member"))
    return spread.mapInPandas(_extract, LINES_SCHEMA).withColumn(
        "member", F.regexp_replace("member", "^.*/", "")
    )


PACKED_SCHEMA = "file_id bigint, archive_name string, member string, line_no bigint, line string, error string"


def _members(file_name: str, content: bytes) -> Iterator[tuple[str, io.IOBase]]:
    """Name, without folders, and stream of every XML file in an archive."""
    if _kind(file_name) == "zip":
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for name in z.namelist():
                if name.endswith(".xml"):
                    with z.open(name) as stream:
                        yield name.rsplit("/", 1)[-1], stream
    else:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as t:
            for info in _tar_files(t):
                if info.name.endswith(".xml"):
                    yield info.name.rsplit("/", 1)[-1], t.extractfile(info)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file_id, archive, file_name, content in pdf.itertuples(index=False, name=None):
            # Read to the end once before any line goes out: a broken archive gives none.
            try:
                for member, stream in _members(file_name, content):
                    for _ in _lines(archive, member, stream):
                        pass
            except (OSError, EOFError, ValueError, TypeError, AttributeError, zipfile.BadZipFile,
                    tarfile.TarError, zlib.error, lzma.LZMAError, NotImplementedError, RuntimeError) as e:
                yield pd.DataFrame({"file_id": [file_id], "archive_name": archive, "member": None, "line_no": None,
                                    "line": None, "error": f"{type(e).__name__}: {e}"})
                continue
            for member, stream in _members(file_name, content):
                for lines in _lines(archive, member, stream):
                    yield lines.assign(file_id=file_id, error=None)


def packed_lines(archives: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Unpack archives that a table holds: ``file_id, archive_name, file_name, content``.

    Returns the lines of their XML files (``file_id, archive_name, member,
    line_no, line``) and the archives that can't be read to their end
    (``file_id, archive_name, error``), which give no lines and are named in
    the log. Both are written to ``folder``, so that archives are unpacked
    once. An archive is one row, so it is read by one task.
    """
    rows = archives.select("file_id", "archive_name", "file_name", "content")
    rows.repartition("file_id").mapInPandas(_unpack, PACKED_SCHEMA).write.parquet(folder)
    unpacked = archives.sparkSession.read.schema(PACKED_SCHEMA).parquet(folder)
    broken = unpacked.where("error is not null").select("file_id", "archive_name", "error")
    for r in broken.toLocalIterator():
        log.warning("archive %s of %s can't be unpacked: %s", r.file_id, r.archive_name, r.error)
    return unpacked.where("error is null").drop("error"), broken
