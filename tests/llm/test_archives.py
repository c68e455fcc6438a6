"""Tests for WARC files and fixity audits. Pages are synthetic and all corruption is deliberate."""

import gzip
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest

from tallyhouse.llm import fixity, warc
from tests.llm.support import make_text
from tests.support import rows_of

NOON = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)
PAGES = [
    (n, f"http://site.test/{n}", f"<p>{make_text(300, n)}</p>") for n in range(400)
]
EDGE_CASE_PAGES = [
    (None, None, None),
    (-1, "http://site.test/a b\r\né", ""),
    (-2, "http://site.test/nested", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n🛒"),
    (-3, "http://site.test/long", make_text(60_000, 1)),
    *PAGES[:1] * 2,
]


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(1)


def plain_records(*texts: str) -> list[bytes]:
    return [
        warc.encode_record(1, b"http://site.test", text.encode(), "2026")
        for text in texts
    ]


def run_audit(spark, folder: Path, *replicas: str):
    trees = fixity.hash_replicas(spark, {name: str(folder / name) for name in replicas})
    return fixity.audit(trees, replicas)


def test_pages_round_trip_across_multiple_files(spark, tmp_path):
    folder = str(tmp_path / "two words")
    written = warc.write_archive(
        pages(spark, PAGES + EDGE_CASE_PAGES), folder, NOON, 2**17
    )
    records = warc.read_archive(spark, folder).collect()
    assert written.count() > 3 and all(record.intact for record in records)
    payloads = sorted(record.block.decode() for record in records)
    assert payloads == sorted(html or "" for *_, html in PAGES + EDGE_CASE_PAGES)
    first_file = gzip.decompress(min(Path(folder).glob("*.gz")).read_bytes())
    assert first_file.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
    assert b"WARC-Date: 2026-01-01T12:00:00Z" in first_file
    with pytest.raises(FileExistsError):
        warc.write_archive(pages(spark, PAGES), folder, NOON)


def test_audit_locates_bit_flip_using_only_mismatched_branch(spark, tmp_path):
    warc.write_archive(pages(spark, PAGES), str(tmp_path / "a"), NOON)
    shutil.copytree(tmp_path / "a", tmp_path / "b")
    (file,) = (tmp_path / "b").glob("*.gz")
    data = bytearray(file.read_bytes())
    data[200_000] ^= 1
    file.write_bytes(data)

    trees = fixity.hash_replicas(spark, {name: str(tmp_path / name) for name in "ab"})
    # Leaves under matching branch hashes are never compared, so pruning them has no effect.
    pruned = trees.filter(
        "level > 0 OR replica = 'a' OR offset BETWEEN 190000 AND 270000"
    )
    lost, corrupt = (
        fixity.audit(pruned, ["a", "b"]).orderBy("problem", ascending=False).collect()
    )
    assert (lost.problem, corrupt.problem, lost.repair_from) == ("lost", "corrupt", "a")
    for finding in (lost, corrupt):
        assert (
            finding.replica == "b"
            and 0 <= 200_000 - finding.offset < finding.length < 3000
        )


def test_majority_vote_identifies_lost_altered_and_moved_records(spark, tmp_path):
    one, two, three = plain_records("one", "two", "three")
    intact_files = dict.fromkeys(
        ["same", "cut", "edited", "shifted", "missing"], one + two + three
    )
    damaged_files = {
        "same": intact_files["same"],
        "cut": one + two + three[:50],
        "edited": one + two.replace(b"2026", b"2027") + three,
        "shifted": one + three,
    }
    for replica, contents in {
        "bad": damaged_files,
        "good": intact_files,
        "better": intact_files,
    }.items():
        (tmp_path / replica).mkdir()
        for name, data in contents.items():
            (tmp_path / replica / f"{name}.warc").write_bytes(data)
    findings = run_audit(spark, tmp_path, "bad", "good", "better")
    assert rows_of(findings, "replica", "file", "problem", "repair_from") == [
        ("bad", "cut.warc", "corrupt", None),
        ("bad", "cut.warc", "lost", "good"),
        ("bad", "edited.warc", "altered", "good"),
        *[("bad", "missing.warc", "lost", "good")] * 3,
        ("bad", "shifted.warc", "lost", "good"),
        ("bad", "shifted.warc", "moved", "good"),
    ]


def test_audit_detects_block_digest_mismatch_when_all_replicas_agree(spark, tmp_path):
    (record,) = plain_records("payload")
    for replica in "ab":
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "x.warc").write_bytes(
            record.replace(b"payload", b"PAYLOAD")
        )
    findings = run_audit(spark, tmp_path, "a", "b")
    assert rows_of(findings, "replica", "problem") == [
        ("a", "corrupt"),
        ("b", "corrupt"),
    ]


def test_empty_archives_have_no_records_and_no_problems(spark, tmp_path):
    for replica in "ab":
        assert warc.write_archive(
            pages(spark, []), str(tmp_path / replica), NOON
        ).isEmpty()
    assert warc.read_archive(spark, str(tmp_path / "a")).isEmpty()
    assert run_audit(spark, tmp_path, "a", "b").isEmpty()
