"""Zipped export archives held in table cells.

Spark has no ZIP codec for data held in a column, so this is the one place
where Python runs on the executors: ``mapInArrow`` opens each archive in
the task that scanned it and hands back plain bytes. Everything after that
-- decoding, CSV tokenization, binding, parsing, aggregation -- is native
Spark (see :mod:`catchflow.sources.delimited`).

The member read is the first, in central-directory order, whose name ends
in ``.csv`` in any case. Its bytes are streamed out in record-aligned chunks
of bounded size: a chunk ends only where a record ends by the tokenizer's own
rule, so no record is split and no row ever holds a whole multi-gigabyte member. Each
chunk row also carries the member's header record, so every chunk can be
tokenized on its own.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from catchflow.functions.stages import spread

# Ship these helpers to the executors by value, so workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A worker holds a few times this much of what it unpacks.
DEFAULT_CHUNK_BYTES = 4 << 20
_BOM = b"\xef\xbb\xbf"
# Records as the CSV tokenizer cuts them: a quote opens a quoted field only at
# the field's beginning.
_QUOTED = rb'"[^"]*+(?:""[^"]*+)*+"[^;\n]*+'
_CLOSED_RECORD = re.compile(rb'(?:%b|(?!")[^;\n]*+)(?:;(?:%b|(?!")[^;\n]*+))*+\n' % (_QUOTED, _QUOTED))
_LAST_RECORD = re.compile(rb'(?:%b|[^;\n]*+)(?:;(?:%b|[^;\n]*+))*+(?:\n|\Z)' % (_QUOTED, _QUOTED))
_BLANK = re.compile(rb"[ \t]*\r?\n?")

MEMBERS_SCHEMA = "archive_id bigint, member_no int, member_name string, chosen boolean"
CHUNKS_SCHEMA = "archive_id bigint, member string, chunk_no int, first_record bigint, header binary, body binary"


def _chosen(members):
    """The first member with a .csv name; names can repeat."""
    return next((m for m in members if m.filename.lower().endswith(".csv")), None)


def _next_record(buf, pos, eof):
    """The match of the record at ``pos``, or None if more bytes are needed or
    none are left. A quoted field whose end isn't in ``buf`` may go on in the
    bytes to come; only at the member's end is its quote an ordinary one."""
    if pos == len(buf):
        return None
    return _CLOSED_RECORD.match(buf, pos) or (_LAST_RECORD.match(buf, pos) if eof else None)


def _member_chunks(fh, chunk_bytes, head_records=None):
    """Yield (header, body, first_record) for one member: its first non-blank
    record (None for an empty member), whole records of about ``chunk_bytes``
    bytes, and how many non-blank data records came before them.

    With ``head_records`` only that many are read, in one chunk; the rest of
    the member is never decompressed.
    """
    block = min(chunk_bytes, 1 << 16) if head_records is not None else chunk_bytes
    buf, eof = fh.read(block).removeprefix(_BOM), False
    header, pos, before, records = None, 0, 0, 0
    while header is None or records != head_records:
        found = _next_record(buf, pos, eof)
        if found is None:
            if eof:
                break
            more = fh.read(block)
            eof = not more
            buf += more
            continue
        pos = found.end()
        blank = _BLANK.fullmatch(found[0])
        if header is None:
            if not blank:
                header = found[0].removesuffix(b"\n").removesuffix(b"\r")
                buf, pos = buf[pos:], 0
            continue
        records += not blank
        if pos >= chunk_bytes and head_records is None:
            yield header, buf[:pos], before
            buf, pos, before = buf[pos:], 0, records
    if pos or not before:
        yield header, buf[:pos] if header is not None else b"", before


def _open(blob):
    """The archive in an Arrow cell, read in place."""
    import zipfile

    import pyarrow as pa

    return zipfile.ZipFile(pa.BufferReader(blob.as_buffer()))


def _list_members(batches):
    import pyarrow as pa

    for batch in batches:
        ids, nos, names, chosen = [], [], [], []
        for aid, blob in zip(batch.column("archive_id").to_pylist(), batch.column("content")):
            members = _open(blob).infolist()
            pick = _chosen(members)
            for i, member in enumerate(members, 1):
                ids.append(aid)
                nos.append(i)
                names.append(member.filename)
                chosen.append(member is pick)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(nos, pa.int32()), pa.array(names, pa.string()), pa.array(chosen, pa.bool_())],
            names=["archive_id", "member_no", "member_name", "chosen"],
        )


def _extract(batches, chunk_bytes, head_records, header_only, require_member, keep):
    import pyarrow as pa

    def emit(batch, rows):
        cols = list(zip(*rows)) if rows else [[], [], [], [], [], [], []]
        arrays = [
            pa.array(cols[1], pa.int64()),
            pa.array(cols[2], pa.string()),
            pa.array(cols[3], pa.int32()),
            pa.array(cols[4], pa.int64()),
            pa.array(cols[5], pa.binary()),
            pa.array(cols[6], pa.binary()),
        ]
        # Archive attributes pass through by row position: no join needed.
        taken = pa.array(cols[0], pa.int64())
        arrays += [batch.column(k).take(taken) for k in keep]
        return pa.RecordBatch.from_arrays(arrays, names=["archive_id", "member", "chunk_no", "first_record", "header", "body", *keep])

    for batch in batches:
        rows, size = [], 0
        ids = batch.column("archive_id").to_pylist()
        blobs = batch.column("content")
        for row, aid in enumerate(ids):
            zf = _open(blobs[row])
            member = _chosen(zf.infolist())
            if member is None:
                if require_member:
                    raise ValueError(f"archive {aid} holds no .csv member")
                rows.append((row, aid, None, 0, 0, None, None))
                continue
            with zf.open(member) as fh:
                limit = 0 if header_only else head_records
                for chunk_no, (header, body, first) in enumerate(_member_chunks(fh, chunk_bytes, limit)):
                    rows.append((row, aid, member.filename, chunk_no, first, header, None if header_only else body))
                    size += len(body)
                    if size >= chunk_bytes:
                        yield emit(batch, rows)
                        rows, size = [], 0
        yield emit(batch, rows)


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive, in central-directory order, with
    the member the export job reads marked ``chosen``."""
    return spread(archives.select("archive_id", "content")).mapInArrow(_list_members, MEMBERS_SCHEMA)


def archive_chunks(
    archives: DataFrame,
    *,
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
    head_records: int | None = None,
    header_only: bool = False,
    require_member: bool = True,
    keep: tuple[str, ...] = (),
    scan: bool = True,
) -> DataFrame:
    """The chosen member of each archive as record-aligned byte chunks.

    Columns: ``archive_id``, ``member``, ``chunk_no``, ``first_record`` (data
    records in the chunks before), ``header`` (first record, bytes), ``body`` (following records, bytes) and the ``keep``
    columns of the archive row. An archive without a ``.csv`` member fails
    the job, or with ``require_member=False`` gives one row with a null
    member. An empty member gives a null header. ``scan`` says that
    ``archives`` is read straight from a table, so that a small one may be
    spread over more tasks.
    """

    def run(batches):
        return _extract(batches, chunk_bytes, head_records, header_only, require_member, keep)

    fields = {f.name: f for f in archives.schema.fields}
    extra = ", ".join(f"{k} {fields[k].dataType.simpleString()}" for k in keep)
    schema = CHUNKS_SCHEMA + (", " + extra if extra else "")
    needed = archives.select("archive_id", "content", *keep)
    return (spread(needed) if scan else needed).mapInArrow(run, schema)
