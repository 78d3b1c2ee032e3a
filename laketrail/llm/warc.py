"""Archive web pages as WARC records in seekable Zstandard bundles, and read them back.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``, which gives the bundle,
the frame and the offset within that frame of each record. One record thus costs one small frame.

Tasks write the bundles themselves, through Arrow's file systems (a shared mount, HDFS, S3, GCS or
Azure). A bundle is renamed to the hash of its content once it is whole, and belongs to the archive
only if the index, which Spark commits, names it. A task may therefore fail or run twice.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laketrail.llm.batches import iter_slice_bounds
from laketrail.llm.documents import identity
from laketrail.llm.seekable import FrameReader, FrameWriter
from laketrail.llm.sieve import bloom_join
from laketrail.llm.warc_records import format_record, parse_record, record_id
from laketrail.relational.joins import join_lookup
from laketrail.sources import folders
from laketrail.sources.scratch import materialize, materialize_and_count

MIN_REVISIT_BYTES = 1000

_LOCATION_SCHEMA = "bundle string, frame int, offset long"
_INDEX_SCHEMA = f"page_id long, record_id string, {_LOCATION_SCHEMA}, length long"
_RECORDS_SCHEMA = f"""page_id long, payload_bytes long, payload_digest string, record_type string,
    refers_to long, record_id string, url string, payload binary, {_LOCATION_SCHEMA}"""


@dataclass(frozen=True)
class ArchiveLayout:
    """Frames end after ``frame_bytes`` of records, bundles after ``bundle_bytes`` of frames.

    No record is split, however long. Larger frames compress better and make a look-up dearer.
    """

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**28
    level: int = 3


DEFAULT_LAYOUT = ArchiveLayout()


def plan_records(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """What to write for each row of ``page_id``, ``url`` and ``html``.

    Of equal payloads of at least ``min_revisit_bytes``, that with the greatest id is stored, and
    the others have that id in ``refers_to`` and an empty ``payload``. They are found from their
    SHA-256 alone, since SHA-1 can be made to collide.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(
        identity(F.col("page_id").cast("long"), payload).alias("page"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    large = keyed.where(F.length("payload") >= min_revisit_bytes)
    hashed = materialize(
        large.select("page", F.unhex(F.sha2("payload", 256)).alias("content"))
    )
    copied = (
        hashed.groupBy("content")
        .agg(F.max("page.id").alias("refers_to"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    copies = join_lookup(hashed, copied, ["content"])
    revisits = copies.where(~F.col("page.id").eqNullSafe(F.col("refers_to")))
    referring = materialize(revisits.select("page", "refers_to").distinct())
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    return bloom_join(keyed, referring, "page", "left").select(
        F.col("page.id").alias("page_id"),
        "url",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "refers_to",
        stored.alias("payload"),
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    layout: ArchiveLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write a record for each row, as in ``plan_records``, into a new archive; return its index.

    Records are dated ``captured_at``, or now. A null ``html`` is an empty payload, and a null or
    empty ``url`` reads back as null. A null id is less than any other. Repeated rows give repeated
    records, which are all responses if they tie for the greatest id. Other columns are ignored, and
    no rows give an empty archive.
    """
    spark = pages.sparkSession
    folder = folders.qualify_path(spark, folder)
    folders.create_folder(spark, f"{folder}/bundles")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_bundles, folder=folder, date=date, layout=layout)
    _map_in_arrow(
        plan_records(pages, min_revisit_bytes), write, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's two ids, and its ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records, read frame by frame, one bundle to a task.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full payload even for a
    revisit, whose ``payload`` is null and whose ``refers_to`` is the page that has it. A damaged
    frame or payload fails the job.
    """
    bundles, n_bundles = materialize_and_count(
        read_index(spark, folder)[["bundle"]].distinct()
    )
    scan = partial(_scan_bundles, folder=folders.qualify_path(spark, folder))
    return _map_in_arrow(bundles.repartition(max(n_bundles, 1)), scan, _RECORDS_SCHEMA)


def fetch_records(folder: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``read_archive`` for a column ``page_id`` or ``record_id``.

    Only their frames are read. Null and unknown ids give nothing, and repeated ones count once.
    """
    spark = wanted.sparkSession
    key = "record_id" if "record_id" in wanted.columns else "page_id"
    places = read_index(spark, folder).join(
        wanted.select(key).distinct(), key, "left_semi"
    )
    # Spark would size the tasks by these small rows rather than by the frames behind them.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = places.select("bundle", "frame", "offset").repartition(
        n_tasks, "bundle", "frame"
    )
    fetch = partial(_fetch_from_bundles, folder=folders.qualify_path(spark, folder))
    return _map_in_arrow(
        dealt.sortWithinPartitions("bundle", "frame"), fetch, _RECORDS_SCHEMA
    )


def _map_in_arrow(
    frame: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[list[dict]]],
    columns: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields lists of rows."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return frame.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist(rows, schema) for rows in function(batches)
        ),
        columns,
    )


def _resolve_bundle_folder(folder: str) -> tuple[FileSystem, str]:
    """Arrow's view of the bundles below an address as Hadoop writes it."""
    scheme, _, rest = folder.partition(":")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}/bundles")


def _write_bundles(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, layout: ArchiveLayout
) -> Iterator[list[dict]]:
    files, root = _resolve_bundle_folder(folder)
    frames = _build_frames(batches, date, layout.frame_bytes)
    for first in frames:
        draft, entries = f"{root}/_draft-{uuid.uuid4().hex}", []
        with files.open_output_stream(draft) as file:
            writer = FrameWriter(file, layout.level)
            for content, records in chain([first], frames):
                number = writer.append(content)
                entries += [record | {"frame": number} for record in records]
                if writer.size >= layout.bundle_bytes:
                    break
            name = f"{writer.finish()[:32]}.warc.zst"
        files.move(draft, f"{root}/{name}")
        yield [entry | {"bundle": name} for entry in entries]


def _build_frames(
    batches: Iterator[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """The content of each frame, with the ids and places of its records."""
    parts = (
        batch[first:end]
        for batch in batches
        for first, end in iter_slice_bounds(batch["payload"])
    )
    content, entries = bytearray(), []
    for page in chain.from_iterable(part.to_pylist() for part in parts):
        record = format_record(page, date)
        own_id = record_id(page["page_id"], page["payload_digest"])
        place = {"offset": len(content), "length": len(record)}
        entries.append({"page_id": page["page_id"], "record_id": own_id} | place)
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _scan_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[list[dict]]:
    files, root = _resolve_bundle_folder(folder)
    for name in chain.from_iterable(batch["bundle"].to_pylist() for batch in batches):
        with files.open_input_file(f"{root}/{name}") as file:
            reader = FrameReader(file)
            for number in range(len(reader)):
                content, offset, records = reader.frame(number), 0, []
                while offset < len(content):
                    place = {"bundle": name, "frame": number, "offset": offset}
                    record, offset = parse_record(content, offset)
                    records.append(record | place)
                yield records


def _fetch_from_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[list[dict]]:
    files, root = _resolve_bundle_folder(folder)
    places = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, in_bundle in groupby(places, itemgetter("bundle")):
        with files.open_input_file(f"{root}/{name}") as file:
            reader = FrameReader(file)
            for number, in_frame in groupby(in_bundle, itemgetter("frame")):
                content = reader.frame(number)
                yield [
                    parse_record(content, place["offset"])[0] | place
                    for place in in_frame
                ]
