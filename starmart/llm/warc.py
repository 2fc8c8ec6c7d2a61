"""Derive WARC metadata and plain-text conversion records from response records.

Each response of a crawl gets a ``metadata`` record with the facts of its page (title, links, sizes) and a
``conversion`` record with its text. Both name the response in ``WARC-Refers-To``, keep its target and date
and carry digests of their own, so that either can be stored apart and traced back (ISO 28500:2017).
"""

from __future__ import annotations

import html
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRLF = "\r\n"
# Elements whose content is no text of the page, and elements that begin a line of their own.
HIDDEN = frozenset(["script", "style", "template", "noscript", "svg"])
BLOCKS = frozenset("""address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav
    ol p pre section table tbody td tfoot th thead title tr ul""".split())
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)|<!--|<[!?/]")
_STOP = re.compile("[>\"']")
_HREF = re.compile(r"""(?<![^\s"'/])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _tag_end(page: str, at: int) -> int:
    """The place after the ``>`` that ends a tag, past any in quotes; -1 if the tag never ends."""
    while stop := _STOP.search(page, at):
        if stop[0] == ">":
            return stop.end()
        at = page.find(stop[0], stop.end()) + 1
        if not at:
            break
    return -1


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """The visible text of an HTML page (one line per block, without empty lines), its title and its link targets.

    The page is read once from start to end. As in browsers, a tag or a hidden element that never ends hides the rest.
    """
    parts, links, title_at, title, at = [], [], None, None, 0
    while tag := _TAG.search(page, at):
        parts.append(page[at:tag.start()])
        closing, name = tag[1], (tag[2] or "").lower()
        if tag[0] == "<!--":
            at = page.find("-->", tag.end()) + 3 or len(page)
            at = at if at > 2 else len(page)
            continue
        at = _tag_end(page, tag.end()) if name else page.find(">", tag.end()) + 1 or -1
        if at < 0:
            at = len(page)
            break
        if name in BLOCKS:
            parts.append("\0")
        if name == "title" and title is None:
            if closing and title_at is not None:
                title = " ".join(html.unescape("".join(parts[title_at:]).replace("\0", " ")).split())
            elif not closing:
                title_at = len(parts)
        elif name == "a" and not closing and (href := _HREF.search(page, tag.end(), at)):
            links.append(html.unescape("".join(g for g in href.groups() if g)))
        elif name in HIDDEN and not closing:
            end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
    parts.append(page[at:])
    # White space of the source means nothing; only block elements break lines.
    lines = (" ".join(html.unescape(line).split()) for line in "".join(parts).split("\0"))
    return "\n".join(filter(None, lines)), title, links


def _blocks(pages: pd.Series, headers: pd.Series, digests: pd.Series) -> pd.DataFrame:
    rows = []
    for page, header, source in zip(pages, headers, digests, strict=True):
        text, title, links = read_page(page)
        facts = {"links": links, "source_digest": source, "source_headers": header, "title": title}
        rows.append((json.dumps(facts, ensure_ascii=False, sort_keys=True), text))
    return pd.DataFrame(rows, columns=["metadata", "conversion"])


def digest(block: Column) -> Column:
    """The labelled SHA-1 digest of a block, in hexadecimal."""
    return F.concat(F.lit("sha1:"), F.sha1(block.cast("binary")))


def record_id(*parts: Column) -> Column:
    """A URN that depends on ``parts`` alone, so that a repeated run names its records alike."""
    h = F.md5(F.to_json(F.struct(*[p.alias(f"part{i}") for i, p in enumerate(parts)])).cast("binary"))
    pieces = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *pieces)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records, ``metadata`` and ``conversion``, for each response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (as in WARC-Date), ``http_headers`` and
    ``payload`` (the page as text); other columns are ignored. Returns ``record_id, warc_type, refers_to,
    target_uri, date, content_type, source_headers, source_digest, block_digest, content_length, block``.
    ``source_headers`` and ``source_digest`` are the response's HTTP headers and the digest of its payload; the metadata block
    names them too, so that written records can be checked against their response.

    A missing payload counts as an empty page. Missing fields of a response are missing in its records.
    Repeated responses give repeated records with equal ids.
    """
    r = responses.select("record_id", "target_uri", "date", "http_headers", F.coalesce("payload", F.lit("")).alias("payload"))
    blocks = F.pandas_udf(_blocks, "metadata string, conversion string")
    made = r.withColumn("source_digest", digest(F.col("payload"))).withColumn("made", blocks("payload", "http_headers", "source_digest")).drop("payload")
    kinds = {"metadata": "application/json", "conversion": "text/plain; charset=utf-8"}
    records = F.array(*[F.struct(F.lit(k).alias("warc_type"), F.lit(t).alias("content_type"), F.col(f"made.{k}").alias("block")) for k, t in kinds.items()])
    each = made.select("*", F.explode(records).alias("r")).select("*", "r.*")
    return each.select(
        record_id(F.col("record_id"), F.col("target_uri"), F.col("date"), F.col("source_digest"), F.col("warc_type")).alias("record_id"), "warc_type",
        F.col("record_id").alias("refers_to"), "target_uri", "date", "content_type", F.col("http_headers").alias("source_headers"), "source_digest",
        digest(F.col("block")).alias("block_digest"), F.octet_length("block").cast("long").alias("content_length"), "block")


def serialised(records: DataFrame) -> DataFrame:
    """``record``: each derived record in the WARC/1.1 format, ready to be written one after the other.
    Fields that are missing are left out."""
    fields = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri",
              "WARC-Date": "date", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type", "Content-Length": "content_length"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in fields.items()]
    head = F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines)
    return records.select(F.concat(head, F.lit(CRLF * 2), "block", F.lit(CRLF * 2)).alias("record"))
