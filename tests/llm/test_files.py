"""Tests for atomic file writes from failed or concurrent task attempts."""

import pytest

from crewledger.llm import files


def test_failed_attempt_leaves_no_files(tmp_path):
    with pytest.raises(EOFError), files.creating(f"file://{tmp_path}/shard") as stream:
        stream.write(b"half")
        raise EOFError
    assert not list(tmp_path.iterdir())


def test_concurrent_attempts_produce_one_complete_file(tmp_path):
    path = f"file://{tmp_path}/shard"
    with files.creating(path) as slow_writer:
        slow_writer.write(b"wh")
        with files.creating(path) as fast_writer:
            fast_writer.write(b"whole")
        assert (tmp_path / "shard").read_bytes() == b"whole"
        slow_writer.write(b"ole")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]
