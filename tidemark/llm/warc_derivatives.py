"""Derive metadata and plain-text records from archived web responses.

Each response of a web archive gives two new records that point back to it by
``WARC-Refers-To``: a ``metadata`` record with title, language and links, and a
``conversion`` record with the page's text.  Both carry the response's address,
date, HTTP headers and payload digest, and a digest of their own block.

A table of responses has record_id, target_uri, date, http_headers (the whole
header block) and payload.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textbatch import with_text_columns
from tidemark.sources.tables import read_table

_LINE = "\r\n"
# What is left open runs to the end of the page, so no pattern is tried twice over the same text.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*(?:>|\Z)", re.I)
_TAG = re.compile(r"<[/!?a-z][^>]*(?:>|\Z)", re.I)
#: Tags with a field of the metadata record.  Each is read once, up to its end, and then searched for its attribute.
_FIELD_TAG = re.compile(r"<(a|html|title)\b([^>]*)(>?)", re.I)
_LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_UP_TO_TAG = re.compile("[^<]*")


def page_text(page: str) -> str:
    """Visible text of a page: one line per block element, white space collapsed."""
    shown = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in shown.splitlines())))


def page_fields(page: str) -> str:
    """Title, language and links as the lines of a metadata record."""
    shown = _HIDDEN.sub(" ", page)
    title, language, links = None, None, {}
    for tag in _FIELD_TAG.finditer(shown):
        name = tag[1].lower()
        if name == "a" and (link := _LINK.search(tag[2])):
            links[link[1]] = None
        elif name == "html" and language is None:
            language = _LANGUAGE.search(tag[2])
        elif name == "title" and title is None and tag[3]:
            title = _UP_TO_TAG.match(shown, tag.end())
    fields = [("title", " ".join(html.unescape(title[0]).split()))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("outlink", html.unescape(link)) for link in links]
    return "".join(f"{name}: {value}{_LINE}" for name, value in fields)


def _record_id(*parts: Column) -> Column:
    digest = F.sha2(F.to_json(F.struct(*(p.cast("string").alias(f"p{i}") for i, p in enumerate(parts)))), 256)
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def responses_of_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Responses for captured pages (page_id, url, html), which keep page_id.

    ``date`` stands for the unknown time of capture.  A null page has an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    headers = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), F.octet_length(payload))
    return pages.select("page_id", _record_id(F.col("page_id"), F.col("url"), payload).alias("record_id"), F.col("url").alias("target_uri"), F.lit(date).alias("date"), headers.alias("http_headers"), payload.alias("payload"))


def derive_records(responses: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Two records for every response: one ``metadata`` and one ``conversion``.

    Columns: those in ``carry``, record_type, record_id, refers_to, target_uri,
    date, content_type, source_headers, source_digest (of the response's
    payload), block_digest, content_length (bytes) and block.  A response with a
    null or empty payload gives records with empty blocks.  Record ids depend on
    the response's id alone, so a rerun gives the same ones.
    """
    carry = carry or []

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        def convert(batch: pa.RecordBatch) -> list[pa.Array]:
            fields, texts = [], []
            for value in batch.column(0):
                page = value.as_py() or ""
                fields.append(page_fields(page))
                texts.append(page_text(page))
            return [pa.array(fields, pa.string()), pa.array(texts, pa.string())]

        return convert

    source = responses.select(*carry, "record_id", "target_uri", "date", "http_headers", _digest(F.coalesce("payload", F.lit(""))).alias("source_digest"), "payload")
    kept = [c for c in source.columns if c != "payload"]
    converted = with_text_columns(source, "__fields string, __text string", start, kept, ["payload"])
    record = lambda kind, content, block: F.struct(F.lit(kind).alias("record_type"), F.lit(content).alias("content_type"), F.col(block).alias("block"))
    records = converted.select("*", F.inline(F.array(record("metadata", "application/warc-fields", "__fields"), record("conversion", "text/plain; charset=utf-8", "__text"))))
    return records.select(
        *carry,
        "record_type",
        _record_id(F.col("record_id"), F.col("record_type")).alias("record_id"),
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "date",
        "content_type",
        F.col("http_headers").alias("source_headers"),
        "source_digest",
        _digest(F.col("block")).alias("block_digest"),
        F.octet_length("block").cast("long").alias("content_length"),
        "block",
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC 1.0 files, one for each partition, to a new folder.

    The response's HTTP headers follow in ``X-Source-Header`` fields.
    """
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    source = F.transform(F.filter(F.split("source_headers", "\r?\n"), lambda line: line != ""), lambda line: F.concat(F.lit("X-Source-Header: "), line))
    head = F.concat_ws(
        _LINE,
        F.lit("WARC/1.0"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")),
        field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-Date", F.col("date")),
        field("WARC-Block-Digest", F.col("block_digest")),
        field("X-Source-Payload-Digest", F.col("source_digest")),
        source,
        field("Content-Type", F.col("content_type")),
        field("Content-Length", F.col("content_length")),
    )
    # Two line ends close every record, and so separate them.
    records.select(F.concat(head, F.lit(2 * _LINE), "block")).write.option("lineSep", 2 * _LINE).option("compression", "gzip").text(path)


def page_derivatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records of every captured page."""
    return derive_records(responses_of_pages(read_table(spark, folder, "pages")), carry=["page_id"])
