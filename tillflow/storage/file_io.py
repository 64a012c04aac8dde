"""List, read and copy whole files inside Spark tasks.

Spark's built-in file sources skip empty files and names that start with an underscore, and cannot write raw bytes
to a specific file name. Landing must account for every file, so its tasks use Arrow file systems instead.
"""

from __future__ import annotations

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Serialize this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 16 << 20
# Writes to these object stores are atomic, so no temporary file is needed.
OBJECT_STORES = ("s3", "gcs", "abfs")

LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_folder", pa.bool_()),
        ("modified_micros", pa.int64()),
        ("size_bytes", pa.int64()),
    ]
)
COPY_SCHEMA = pa.schema(
    [("size_bytes", pa.int64()), ("md5", pa.string()), ("reason", pa.string())]
)


def open_filesystem(url: str) -> pyarrow.fs.SubTreeFileSystem:
    """Open a file system rooted at a fully qualified Hadoop URL."""
    if url.startswith("file:"):
        return pyarrow.fs.SubTreeFileSystem(
            "/" + url.removeprefix("file:").lstrip("/"), pyarrow.fs.LocalFileSystem()
        )
    filesystem, path = pyarrow.fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))
    return pyarrow.fs.SubTreeFileSystem(path, filesystem)


def read_file(filesystem: pyarrow.fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_file(
    filesystem: pyarrow.fs.SubTreeFileSystem, path: str, content: bytes
) -> None:
    """Write a file atomically and idempotently, so a failed or repeated task never leaves a partial file.

    Existing files are not overwritten: identical content from an earlier attempt is a no-op, and other content raises.
    """
    if ".." in path.split("/"):
        raise PermissionError(f"{path} leads out of its folder")
    if filesystem.get_file_info(path).is_file:
        if read_file(filesystem, path) != content:
            raise FileExistsError(f"{path} already holds other bytes")
        return
    write_path = path
    if filesystem.base_fs.type_name not in OBJECT_STORES:
        write_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
        filesystem.create_dir(posixpath.dirname(path) or ".")
    with filesystem.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if write_path != path:
        filesystem.move(write_path, path)


def expand_folders(
    url: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder in a listing with its entries, passing file rows through unchanged."""
    filesystem = open_filesystem(url)
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(LISTING_SCHEMA)
        for path in batch["path"].filter(is_folder).to_pylist():
            entries = [
                {
                    "path": entry.path,
                    "is_folder": not entry.is_file,
                    "modified_micros": (
                        entry.mtime_ns // 1000 if entry.is_file else None
                    ),
                    "size_bytes": entry.size,
                }
                for entry in filesystem.get_file_info(
                    pyarrow.fs.FileSelector(path, recursive=recursive)
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, LISTING_SCHEMA)


def read_files(
    url: str, missing_ok: bool, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield the content of each path in batches, flushing a batch once it reaches `BATCH_BYTES`."""
    filesystem = open_filesystem(url)
    for paths in batches:
        contents, buffered_bytes = [], 0
        for path in paths.to_pylist():
            is_missing = missing_ok and not filesystem.get_file_info(path).is_file
            contents.append(None if is_missing else read_file(filesystem, path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BATCH_BYTES:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
        if contents:
            yield pa.array(contents, pa.binary())


def copy_files(
    source_url: str | None, target_url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each row's file to its `target` path and append the stored size and checksum, or the failure reason.

    Bytes are read from the `content` column if present, otherwise from `path` under `source_url`. The stored
    size must equal the row's `source_bytes`.
    """
    source_fs = source_url and open_filesystem(source_url)
    target_fs = open_filesystem(target_url)
    for batch in batches:
        has_content = "content" in batch.schema.names
        results = []
        for index, file in enumerate(
            batch.select(["path", "target", "source_bytes"]).to_pylist()
        ):
            try:
                content = (
                    batch["content"][index].as_py()
                    if has_content
                    else read_file(source_fs, file["path"])
                )
                if len(content) != file["source_bytes"]:
                    raise OSError(f"{file['path']} has changed since it was listed")
                write_file(target_fs, file["target"], content)
                stored_size = target_fs.get_file_info(file["target"]).size
            except (OSError, pa.ArrowInvalid) as error:
                results.append({"reason": f"copy_failed: {error}"})
                continue
            reason = None if stored_size == file["source_bytes"] else "size_mismatch"
            results.append(
                {
                    "size_bytes": stored_size,
                    "md5": hashlib.md5(content).hexdigest(),
                    "reason": reason,
                }
            )
        metadata_batch = batch.drop_columns("content") if has_content else batch
        result_batch = pa.RecordBatch.from_pylist(results, COPY_SCHEMA)
        yield pa.RecordBatch.from_arrays(
            metadata_batch.columns + result_batch.columns,
            metadata_batch.schema.names + result_batch.schema.names,
        )
