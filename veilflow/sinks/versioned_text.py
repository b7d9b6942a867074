"""Small text files written by tasks under names of their own, and read back by place.

Spark's text writer has a commit step for each file, which takes longer than
writing a file of a few lines.  Here each task writes its files into a folder
that no other attempt uses and returns where they are.  Files count once a
table or manifest names them, so a failed attempt leaves nothing visible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 20
BYTES_AT_ONCE = 8 << 20


def _own_folder(folder: str) -> tuple[fs.FileSystem, str, str]:
    """The file system, the local path and the full path of a new folder for this task attempt."""
    task = TaskContext.get()
    place = f"{folder}/{task.partitionId():05d}-{task.taskAttemptId()}"
    storage, local = fs.FileSystem.from_uri(place)
    storage.create_dir(local, recursive=True)
    return storage, local, place


def _text_cuts(lines: pa.StringArray) -> tuple[np.ndarray, memoryview]:
    """Byte offsets of each text of an array, and the bytes of all."""
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:lines.offset + len(lines) + 1]
    return offsets, memoryview(lines.buffers()[2] or b"")


def write_batch_files(lines: DataFrame, folder: str, lasting: str, tasks: int) -> DataFrame:
    """Write ``lines`` (block, batch_id, file_name, ord, key, line) as UTF-8 files, a folder for each batch.

    ``ord`` puts the lines of a batch in order, those of a file together.  The
    file named ``lasting`` comes first and repeats its lines in all later
    batches of the block, until one with the same ``key`` replaces them, so
    only changes need to be given.  A block, a range of batches, is written by
    one task.  Returns batch_id and ``path``, its folder.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block, batch_id, file_name, out, paths, current = None, None, None, None, None, {}, {}
        for batch in batches:
            if not batch.num_rows:
                continue
            storage, local, place = _own_folder(folder) if place is None else (storage, local, place)
            ids, blocks = batch.column("batch_id").to_numpy(), batch.column("block").to_numpy()
            names, (offsets, data) = batch.column("file_name").dictionary_encode(), _text_cuts(batch.column("line"))
            kinds, keys = names.indices.to_numpy(), batch.column("key").to_pylist()
            starts = np.flatnonzero((ids[1:] != ids[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for at, end in zip([0, *starts], [*starts, len(ids)]):
                name = names.dictionary[kinds[at]].as_py()
                if blocks[at] != block:
                    block, current = blocks[at], {}
                if ids[at] not in paths:
                    storage.create_dir(f"{local}/batch={ids[at]}")
                    paths[ids[at]] = f"{place}/batch={ids[at]}"
                if name == lasting:
                    current.update((keys[i], bytes(data[offsets[i]:offsets[i + 1]])) for i in range(at, end))
                    continue
                if ids[at] != batch_id:
                    with storage.open_output_stream(f"{local}/batch={ids[at]}/{lasting}") as whole:
                        whole.write(b"".join(current.values()))
                if (ids[at], name) != (batch_id, file_name):
                    if out is not None:
                        out.close()
                    batch_id, file_name = ids[at], name
                    out = storage.open_output_stream(f"{local}/batch={batch_id}/{name}", buffer_size=CHUNK)
                out.write(data[offsets[at]:offsets[end]])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"batch_id": pa.array(paths, pa.int64()), "path": [*paths.values()]})

    ended = lines.select("block", F.col("batch_id").cast("long"), "file_name", "ord", "key",
                         F.concat("line", F.lit("\n")).alias("line"))
    dealt = ended.repartition(tasks, "block").sortWithinPartitions("batch_id", "ord")
    return dealt.drop("ord").mapInArrow(write, "batch_id long, path string")


def write_log_segment(entries: DataFrame, folder: str) -> DataFrame:
    """Write the ``text`` of ``entries`` by ascending ``batch_id`` into one new file.

    Returns the other columns with the file's ``path`` and the entry's place
    in it (``start`` and ``size``, in bytes).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, written = None, "", 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                storage, local, place = _own_folder(folder)
                out, path = storage.open_output_stream(f"{local}/log.txt"), f"{place}/log.txt"
            offsets, data = _text_cuts(batch.column("text"))
            out.write(data[offsets[0]:offsets[-1]])
            places = {"path": pa.array([path] * batch.num_rows), "size": pa.array(np.diff(offsets).astype(np.int64)),
                      "start": pa.array(written + (offsets[:-1] - offsets[0]).astype(np.int64))}
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *places.values()], [*kept.schema.names, *places])
            written += int(offsets[-1] - offsets[0])
        if out is not None:
            out.close()

    kept = entries.drop("text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    ended = kept.columns + [F.concat("text", F.lit("\n")).alias("text")]
    return entries.select(ended).repartition(1).sortWithinPartitions("batch_id").mapInArrow(  # a row per batch
        write, f"{schema}, path string, size long, start long")


def write_folder_files(lines: DataFrame, folder: str, tasks: int) -> DataFrame:
    """Write ``lines`` (batch_id, name, line) as UTF-8 files, each at its ``name`` below ``folder``.

    A file is written by one task, beside its place under a hidden name, and
    then moved there, so a repeated task or run replaces it whole.  Returns
    batch_id and ``path`` with the places of the file's pieces (``start`` and
    ``size``, in bytes), for ``read_lines``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = name = out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            storage, local = fs.FileSystem.from_uri(folder) if storage is None else (storage, local)
            ids, names = batch.column("batch_id").to_numpy(), batch.column("name").dictionary_encode()
            kinds, (offsets, data) = names.indices.to_numpy(), _text_cuts(batch.column("line"))
            starts, places = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, []
            for at, end in zip([0, *starts], [*starts, len(ids)]):
                found = names.dictionary[kinds[at]].as_py()
                if found != name:
                    if out is not None:
                        out.close()
                        storage.move(beside, f"{local}/{name}")
                    name, written = found, 0
                    parent, _, last = f"{local}/{name}".rpartition("/")
                    beside = f"{parent}/.{last}.{TaskContext.get().taskAttemptId()}"
                    storage.create_dir(parent, recursive=True)
                    out = storage.open_output_stream(beside)
                size = int(offsets[end] - offsets[at])
                out.write(data[offsets[at]:offsets[end]])
                places.append((ids[at], f"{folder}/{name}", written, size))
                written += size
            columns = zip(("batch_id", "path", "start", "size"), zip(*places))
            yield pa.RecordBatch.from_pydict({column: list(values) for column, values in columns})
        if out is not None:
            out.close()
            storage.move(beside, f"{local}/{name}")

    dealt = lines.repartition(tasks, "batch_id", "name").sortWithinPartitions("batch_id", "name")
    ended = dealt.select(F.col("batch_id").cast("long"), "name", F.concat("line", F.lit("\n")).alias("line"))
    return ended.mapInArrow(write, "batch_id long, path string, start long, size long")


def read_lines(places: DataFrame) -> DataFrame:
    """The lines of files or parts of files, with ``at``, their number from 0.

    ``places`` has a ``path``, perhaps with ``start`` and ``size`` in bytes;
    its other columns are kept.
    """
    kept = [c for c in places.columns if c not in ("path", "start", "size")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = open_path = None
        for batch in batches:
            rows, numbers, found, held = [], [], [], 0
            for row, place in enumerate(batch.to_pylist()):
                if place["path"] != open_path:
                    storage, local = fs.FileSystem.from_uri(place["path"])
                    source, open_path = storage.open_input_file(local), place["path"]
                source.seek(place.get("start") or 0)
                text = source.read(place.get("size"))
                lines = text.split(b"\n")[:-1]
                found += lines
                numbers += range(len(lines))
                rows += [row] * len(lines)
                held += len(text)
                if held >= BYTES_AT_ONCE or row == batch.num_rows - 1:
                    same = batch.select(kept).take(pa.array(rows, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, pa.array(numbers, pa.int32()), pa.array(found, pa.binary()).view(pa.string())],
                        [*kept, "at", "line"])
                    rows, numbers, found, held = [], [], [], 0

    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in places.select(kept).schema)
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # opening files takes longer than their bytes
    return places.repartition(tasks, "path").sortWithinPartitions("path").mapInArrow(read, f"{schema}at int, line string")
