"""The main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed, and the hashes are counted per host in
Spark. Subtrees that recur on a host's pages are its template and are deleted,
beside elements that by their tag or class never hold an article's text. Pages
with the same text count as one: a page found under many addresses makes no
template.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from catchflow.llm.html import main_text, parse_page, subtree_hashes
from catchflow.llm.tables import written
from catchflow.llm.words import slices

#: A template's subtree is on at least so many pages of a host, and so large a
#: share of them; short lines and headings need the larger share.
TEMPLATE_PAGES, TEMPLATE_SHARE, LINE_SHARE = 10, 0.02, 0.5
SHARES = 64
#: Subtrees of all sites' templates that are sent to every task, 8 bytes each. More
#: of them meet their sites' pages in a shuffle.
SENT_SUBTREES = 2_000_000


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text and
    n_chars.

    Pages are read in one pass, whatever their markup; a page's tree takes about 20
    times its size in memory. Null and empty pages give an empty text. Pages whose url is null or has no
    host count as one site. White space within a block becomes one space, and
    blocks are joined by line feeds.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    sited = pages.withColumn("host", host)
    subtrees = sited.select("host", "html").mapInArrow(_page_subtrees, "host string, page long, subtree long").distinct()
    counts = subtrees.groupBy("host", "subtree").count()
    counts = written(counts.where(f"subtree is null or count >= {TEMPLATE_PAGES}"), "subtrees")
    # Each page text also gives one row without a subtree, which counts them.
    sizes = counts.where("subtree is null").select("host", F.col("count").alias("pages"))
    common = counts.where("subtree is not null").join(sizes, "host")
    # A share of 1 / n leaves at most n times a page's subtrees for each host.
    least = F.when(F.col("subtree") < 0, LINE_SHARE).otherwise(TEMPLATE_SHARE)
    templates = common.where(F.col("count") >= least * F.col("pages")).groupBy("host").agg(
        F.collect_list("subtree").alias("templates")
    )
    size = templates.agg(F.sum(F.size("templates") + 8)).first()[0] or 0
    if size <= SENT_SUBTREES:
        found = sited.join(F.broadcast(templates), "host", "left")
        return _with_texts(found)
    # A host can have very many pages: they are spread over SHARES, and its few
    # templates go to each.
    templates = templates.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)).cast("int")
    return _with_texts(sited.withColumn("share", share).join(templates, ["host", "share"], "left"))


def _with_texts(pages: DataFrame) -> DataFrame:
    found = pages.select("page_id", "url", _main_text("html", "templates").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def _page_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            rows = []
            for host, html in zip(part["host"].to_pylist(), part["html"].to_pylist()):
                page = parse_page(html)
                text = blake2b(main_text(page, set()).encode("utf-8", "replace"), digest_size=8).digest()
                rows += [(host, int.from_bytes(text, "little", signed=True), subtree) for subtree in {None, *subtree_hashes(page)}]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "subtree"])


@F.arrow_udf(StringType())
def _main_text(html: pa.Array, templates: pa.Array) -> pa.Array:
    texts = (main_text(parse_page(h.as_py()), set(t.as_py() or ())) for h, t in zip(html, templates))
    return pa.array(texts, pa.string())
