"""Test committing task-written output files when a task has multiple attempts. All contents are synthetic."""

import pytest

from orderloom.llm import files
from tests.support import collect_sorted_rows, table


def write_draft(output_uri: str, content: bytes) -> str:
    temp_file, stream = files.create_temp_file(output_uri)
    with stream:
        stream.write(content)
    return temp_file


def test_only_committed_attempt_output_is_visible(spark, folder, tmp_path):
    output_uri = files.prepare_output_folder(folder)
    (tmp_path / "part").write_bytes(b"left by a stopped run")
    write_draft(output_uri, b"an attempt that failed")
    _, straggler_stream = files.create_temp_file(output_uri)
    committed_files = [("part", write_draft(output_uri, b"committed"), 9)]
    files.commit_output_folder(
        folder, table(spark, "file string, draft string, n_bytes long", committed_files)
    )
    with straggler_stream:
        straggler_stream.write(b"an attempt that ends late")

    assert collect_sorted_rows(files.manifest(folder)) == [("part", 9)]
    assert (tmp_path / "part").read_bytes() == b"committed"
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == ["manifest", "part"]


def test_commit_is_idempotent_and_missing_temp_file_raises(folder, tmp_path):
    output_uri = files.prepare_output_folder(folder)
    temp_file = write_draft(output_uri, b"content")
    for _ in range(2):
        files.commit_temp_file(output_uri, temp_file, "part")
    assert (tmp_path / "part").read_bytes() == b"content"
    with pytest.raises(FileNotFoundError):
        files.commit_temp_file(output_uri, temp_file, "another")
