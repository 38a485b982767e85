"""Landing bytes as files in a folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        import uuid

        from pyarrow import fs

        # Hadoop writes local URIs with one slash.
        uri = "file://" + folder[5:] if folder.startswith("file:/") and not folder.startswith("file://") else folder
        files, root = fs.FileSystem.from_uri(uri)
        files.create_dir(root, recursive=True)
        for batch in batches:
            sizes, digests = [], []
            for name, content in zip(batch["filename"].to_pylist(), batch["content"].to_pylist(), strict=True):
                target, digest = f"{root}/{name}", hashlib.sha256(content).hexdigest()
                there = files.get_file_info(target)
                if there.type != fs.FileType.File or there.size != len(content) or hashlib.sha256(files.open_input_stream(target, compression=None).read()).hexdigest() != digest:
                    part = f"{root}/.{uuid.uuid4().hex}.part"
                    with files.open_output_stream(part, compression=None) as out:
                        out.write(content)
                    files.move(part, target)
                sizes.append(len(content))
                digests.append(digest)
            yield pa.record_batch([batch["filename"], pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], names=["filename", "landed_bytes", "sha256"])

    return write


def land_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's content to ``folder``/``filename``; returns filename, landed_bytes and sha256 as tasks go on.

    A file appears under its name only when it is whole: tasks write to a
    hidden name first and then rename. A repeated or lost task does no harm,
    and a file that is there already, byte for byte, isn't written again.
    Names must be distinct."""
    return files.select("filename", "content").mapInArrow(_writer(folder), "filename string, landed_bytes long, sha256 string")
