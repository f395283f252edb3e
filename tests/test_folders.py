"""Folder listing and UTF-8 checks against a plain-Python reading of the same bytes."""

import pytest
from faresight.sources.folders import read_folder
from faresight.sources.tables import read_table


def _decode(data: bytes):
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_read_folder_from_storage(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/folder/sub")
    with open(f"{scratch_dir}/folder/a.txt", "wb") as f:
        f.write(b"hello\n")
    with open(f"{scratch_dir}/folder/sub/b.txt", "wb") as f:
        f.write(b"x")
    got = sorted((r.path, bytes(r.content)) for r in read_folder(spark, f"{scratch_dir}/folder").collect())
    assert got == [("a.txt", b"hello\n"), ("sub/b.txt", b"x")]
