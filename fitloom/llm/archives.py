"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block whose last line names the fields of
all later header lines; version 1 has five fields, version 2 ten.  Each
header line ends with the declared length of the block that follows, which
is the only way to find the next record.  WARC needs more than ARC states,
so identifiers, timestamps, record types and digests are synthesised:

- the identifier is a UUID made from the archive's name and the record's
  offset, so converting again gives the same one;
- a payload seen before becomes a ``revisit`` that refers to the first;
- the payload digest is SHA-256.

Spark's text writer stores the records: its line separator is the empty
line pair that closes a WARC record.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARC_RECORD = (
    "archive string, offset long, version string, url string, ip string, date string, "
    "content_type string, http binary, payload binary"
)
WARC_RECORD = (
    "record_id string, record_type string, url string, date string, refers_to string, http string, "
    "payload_bytes long, payload_digest string, payload binary"
)
#: Bytes of a WARC file before compression, so that one task can read it whole.
FILE_BYTES = 128_000_000
#: Header bytes of a record, about.
_HEAD_BYTES = 500
_CRLF = "\r\n"
_FIRST_IN_PARTITION = (1 << 33) - 1


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path`` as rows of ``path`` and ``content``, one whole file a row."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP response head with its empty line, and what follows it."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end():]) if end else (block, b"")


def _arc_records(name: str, content: bytes) -> Iterator[dict]:
    data = _plain(content)
    fields, version, at = ["url", "ip-address", "archive-date", "content-type", "archive-length"], "1", 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        parts = data[at:end].rstrip(b"\r").decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        if parts[0].startswith("filedesc:"):
            parts = data[at:end].decode("utf-8", "replace").split()
        elif len(parts) != len(fields):
            parts = [""]
        if not parts[-1].strip().isdigit():  # an empty or damaged line: the next header may follow
            at = end + 1
            continue
        block = data[end + 1:end + 1 + int(parts[-1])]
        if parts[0].startswith("filedesc:"):
            lines = block.decode("utf-8", "replace").splitlines()
            if len(lines) > 1:
                version, fields = lines[0].split()[0], lines[1].lower().split()
        else:
            named = dict(zip(fields, parts))
            http, payload = _split_http(block)
            yield {"archive": name, "offset": at, "version": version, "url": named["url"], "ip": named.get("ip-address"),
                   "date": named.get("archive-date"), "content_type": named.get("content-type"), "http": http, "payload": payload}
        at = end + 1 + len(block)


def parse_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files given as rows of ``path`` and ``content``.

    Both header versions and gzip are read.  A line that is no header is
    passed over, and a block cut short by the end of its file keeps what is
    there.  Null or empty content gives no records; a file given twice gives
    its records twice.  Other columns are ignored.
    """
    schema = spark_arrow_schema(ARC_RECORD)

    def parse(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                if content.is_valid:
                    yield pa.RecordBatch.from_pylist(list(_arc_records(name.as_py() or "", content.as_py())), schema=schema)

    return files.select("path", "content").mapInArrow(parse, ARC_RECORD)


def spark_arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def to_warc(records: DataFrame, order: Column | None = None, least_bytes: int = 100) -> DataFrame:
    """Synthesise what WARC needs for ARC records.

    Adds record_id, record_type, warc_date, payload_digest (bare hex SHA-256
    of the payload) and refers_to.  Of the records with equal payloads of at
    least ``least_bytes`` the one that is first by ``order`` (default: date,
    archive, offset) is the response and the others revisit it.  Smaller
    payloads are always stored in full.  A date that is not 14 digits becomes
    the start of 1970.
    """
    place = F.sha2(F.concat_ws("\n", F.coalesce("archive", F.lit("")), F.col("offset").cast("string")), 256)
    parts = [F.substring(place, at, n) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    uuid = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-8"), parts[2], F.lit("-8"), parts[3], F.lit("-"), parts[4])
    date = F.regexp_replace(F.col("date"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    named = records.withColumns({
        "record_id": F.concat(F.lit("urn:uuid:"), uuid),
        "warc_date": F.when(date.contains("T"), date).otherwise("1970-01-01T00:00:00Z"),
        "payload_digest": F.sha2("payload", 256),
        "_order": order if order is not None else F.struct("date", "archive", "offset"),
    })
    large = F.octet_length("payload") >= least_bytes
    first = (
        named.where(large).groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.min(F.struct("_order", "record_id"))["record_id"].alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
    )
    again = F.col("_first").isNotNull() & (F.col("_first") != F.col("record_id"))
    return (
        named.join(first, (F.col("payload_digest") == F.col("_digest")) & large, "left")
        .withColumns({"record_type": F.when(again, "revisit").otherwise("response"), "refers_to": F.when(again, F.col("_first"))})
        .drop("_order", "_digest", "_first", "_copies")
    )


def records_per_file(records: DataFrame, file_bytes: int) -> int:
    """How many records of average size fill a file of ``file_bytes``; 1 at least."""
    size = F.coalesce(F.octet_length("http"), F.lit(0)) + F.coalesce(F.octet_length("payload"), F.lit(0)) + _HEAD_BYTES
    return max(1, int(file_bytes / (records.agg(F.avg(size)).first()[0] or _HEAD_BYTES)))


def write_warc(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write the result of ``to_warc`` as gzipped WARC 1.1 files into the new folder ``folder``.

    Files hold about ``file_bytes`` before compression: as many records as fill
    them on average.  A single record is never cut, however long."""
    most = records_per_file(records, file_bytes)
    revisit = F.col("record_type") == "revisit"
    http, payload = F.col("http").cast("string"), F.col("payload").cast("string")
    block = F.when(revisit, http).otherwise(F.concat(http, payload))

    def head(*fields: tuple[str, Column]) -> Column:
        """Header lines; a field without a value is left out."""
        lines = [F.when(v.isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(v, r"[\r\n]+", " "), F.lit(_CRLF))) for name, v in fields]
        return F.concat(F.lit("WARC/1.1" + _CRLF), *(F.coalesce(x, F.lit("")) for x in lines), F.lit(_CRLF))

    bracket = lambda c: F.concat(F.lit("<"), F.col(c), F.lit(">"))
    record = F.concat(
        head(
            ("WARC-Type", F.col("record_type")), ("WARC-Record-ID", bracket("record_id")), ("WARC-Date", F.col("warc_date")),
            ("WARC-Target-URI", F.col("url")), ("WARC-IP-Address", F.col("ip")), ("WARC-Refers-To", bracket("refers_to")),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
            ("X-Payload-Length", F.octet_length("payload").cast("string")),
            ("Content-Type", F.when(F.octet_length("http") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))),
            ("Content-Length", F.octet_length(block).cast("string")),
        ),
        block,
    )
    about = "software: fitloom" + _CRLF
    info = F.concat(
        head(
            ("WARC-Type", F.lit("warcinfo")), ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
            ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            ("Content-Type", F.lit("application/warc-fields")), ("Content-Length", F.lit(str(len(about)))),
        ),
        F.lit(about + _CRLF * 2),
    )
    opens = F.monotonically_increasing_id().bitwiseAND(F.lit(_FIRST_IN_PARTITION)) % most == 0
    (
        records.select(F.concat(F.when(opens, info).otherwise(""), record).alias("value"))
        .write.option("lineSep", _CRLF * 2).option("maxRecordsPerFile", most)
        .option("compression", "gzip").text(folder)
    )


def _warc_records(content: bytes, with_payload: bool) -> Iterator[dict]:
    data, at = _plain(content), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split(_CRLF)[1:]
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start, length = end + 4, int(head.get("content-length", 0))
        at = start + length
        if head.get("warc-type") not in ("response", "revisit", "resource"):
            continue
        http, payload = _split_http(data[start:at])
        revisit = head["warc-type"] == "revisit"
        yield {
            "record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"], "url": head.get("warc-target-uri"),
            "date": head.get("warc-date"), "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "http": http.decode("utf-8", "replace"), "payload_bytes": int(head.get("x-payload-length", 0)) if revisit else len(payload),
            "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": payload if with_payload and not revisit else None,
        }


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The response, revisit and resource records of the WARC files in ``folder``.

    Length and digest of a stored payload are taken from its bytes, those of
    a revisit from its header.  Without ``payload`` that column is null.
    """
    schema = spark_arrow_schema(WARC_RECORD)

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                yield pa.RecordBatch.from_pylist(list(_warc_records(content.as_py(), payload)), schema=schema)

    return read_files(spark, folder).select("content").mapInArrow(parse, WARC_RECORD)
