"""Unpacking zip and tar dump archives back into the dump lines they hold."""

from __future__ import annotations

import gzip
import io
import os
import tarfile
import zipfile

import pyarrow.parquet as pq
import pytest

from forumlake.plans.ingest import ingest_dumps_to_bronze
from forumlake.sources.archives import archive_lines


def _files(tables_dir, sites):
    rows = pq.read_table(os.path.join(tables_dir, "dump_rows.parquet")).to_pylist()
    files = {}
    for r in rows:
        if r["archive_name"] in sites:
            files.setdefault((r["archive_name"], r["member"]), []).append((r["line_no"], r["line"]))
    return {k: [l for _, l in sorted(v)] for k, v in files.items()}


def test_zip_and_tar_round_trip(spark, sf01, tmp_path):
    sites = ["anvilcraft", "brinelore"]
    files = _files(sf01, sites)
    with zipfile.ZipFile(tmp_path / "anvilcraft.dump.zip", "w", zipfile.ZIP_DEFLATED) as z:
        for (site, member), lines in files.items():
            if site == "anvilcraft":
                z.writestr(member, "\n".join(lines) + "\n")
    with tarfile.open(tmp_path / "brinelore.dump.tar.gz", "w:gz") as t:
        for (site, member), lines in files.items():
            if site == "brinelore":
                data = ("\n".join(lines) + "\n").encode("utf-8")
                info = tarfile.TarInfo(f"dump/{member}")
                info.size = len(data)
                t.addfile(info, io.BytesIO(data))
    got = archive_lines(spark, [str(tmp_path / "anvilcraft.dump.zip"),
                                str(tmp_path / "brinelore.dump.tar.gz")])
    by_file = {}
    for r in got.collect():
        by_file.setdefault((r.archive_name, r.member), []).append((r.line_no, r.line))
    assert {k: [l for _, l in sorted(v)] for k, v in by_file.items()} == files
    report = ingest_dumps_to_bronze(got, str(tmp_path / "bronze")).collect()
    assert {(r.archive_name, r.table_name + ".xml") for r in report} == set(files)


def test_whole_run_from_archives(spark, sf01, tmp_path):
    from forumlake.plans.ingest import ingest_archive
    from forumlake.plans.warehouse import run_archives_etl
    from forumlake.tables import read_table

    sites = ["cindertalk", "emberhub"]
    files = _files(sf01, sites)
    paths = []
    for site in sites:
        path = tmp_path / f"{site}.dump.zip"
        with zipfile.ZipFile(path, "w") as z:
            for (s, member), lines in files.items():
                if s == site:
                    z.writestr(member, "\n".join(lines) + "\n")
        paths.append(str(path))
    one = {r.table_name: r for r in ingest_archive(spark, paths[0], str(tmp_path / "b")).collect()}
    assert set(one) == {m[:-4] for s, m in files if s == sites[0]}
    etl = run_archives_etl(spark, paths, read_table(spark, sf01, "archives"), str(tmp_path / "etl"))
    dump = read_table(spark, sf01, "dump_rows").where(f"archive_name IN ('{sites[0]}', '{sites[1]}')")
    report = ingest_dumps_to_bronze(dump, str(tmp_path / "direct")).collect()
    loaded = {}
    for r in report:
        loaded[r.table_name.lower()] = loaded.get(r.table_name.lower(), 0) + r.row_count
    got = {}
    for r in etl.collect():
        got[r.table_name] = got.get(r.table_name, 0) + r.rows
    assert got == {t: n for t, n in loaded.items() if n}


def test_packed_archives_in_a_table(spark, tmp_path):
    """Made-up archives: lines end at line feeds alone, and a cut archive gives none."""
    from forumlake.sources.archives import packed_lines

    text = "﻿one\r\n two \x85x\ry \n\nlast"
    zipped, tarred = io.BytesIO(), io.BytesIO()
    with zipfile.ZipFile(zipped, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("deep/Posts.xml", text)
        z.writestr("notes.txt", "not a dump file")
    with tarfile.open(fileobj=tarred, mode="w") as t:
        for name in ("x/Tags.xml", "x/Votes.xml"):
            data = (name * 5000 + "\n").encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    cut = tarred.getvalue()[:60_000]
    rows = [(1, "a", "a.zip", zipped.getvalue()), (2, "b", "b.tar", tarred.getvalue()), (3, "b", "b2.tar", cut),
            (4, "c", "c.zip", zipped.getvalue()[:50]), (5, "d", "d.zip", None)]
    table = spark.createDataFrame(rows, "file_id long, archive_name string, file_name string, content binary")
    lines, broken = packed_lines(table, str(tmp_path / "lines"))
    found = sorted((r.file_id, r.member, r.line_no, r.line) for r in lines.collect())
    assert found[:4] == [(1, "Posts.xml", i + 1, line) for i, line in enumerate(text.split("\n"))]
    assert [f[:3] for f in found[4:]] == [(2, "Tags.xml", 1), (2, "Votes.xml", 1)]
    assert sorted(r.file_id for r in broken.collect()) == [3, 4, 5]


def test_damaged_tar_archives_give_no_lines(spark, tmp_path):
    """Archives made up for the test: whole, cut at or in the second header, and with that header damaged."""
    from forumlake.sources.archives import packed_lines

    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w") as t:
        for name in ("Posts.xml", "Users.xml"):
            info = tarfile.TarInfo(name)
            info.size = 6
            t.addfile(info, io.BytesIO(b"<a/>\nb"))
    whole = packed.getvalue()
    second = 2 * tarfile.BLOCKSIZE
    damaged = whole[:second] + b"?" * 200 + whole[second + 200:]
    contents = [whole, whole[:second], whole[:second + 100], damaged, gzip.compress(whole), gzip.compress(damaged)]
    table = spark.createDataFrame(
        [(i, "site", "site.tar.gz" if c[:2] == b"\x1f\x8b" else "site.tar", c) for i, c in enumerate(contents)],
        "file_id long, archive_name string, file_name string, content binary")
    lines, broken = packed_lines(table, str(tmp_path / "lines"))
    assert sorted((r.file_id, r.member, r.line) for r in lines.collect()) == [
        (i, member, line) for i in (0, 4) for member in ("Posts.xml", "Users.xml") for line in ("<a/>", "b")]
    assert sorted(r.file_id for r in broken.collect()) == [1, 2, 3, 5]
