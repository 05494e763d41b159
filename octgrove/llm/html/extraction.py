"""Extract the main text of web pages using a wrapper inferred from pages of the same host.

Pages are tokenized map-side and shuffled once, by host. Large hosts are salted with a hash of the
page id and URL to split them into groups of bounded size. Each group infers a wrapper from all of
its pages, without sampling, so every page is guaranteed to match.
"""

import itertools
import json
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    length,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from octgrove.llm.documents import sanitize_text
from octgrove.llm.html.content import extract_articles
from octgrove.llm.html.tokens import tokenize
from octgrove.llm.html.wrappers import Term, infer_wrapper
from octgrove.llm.words import apply_text_udf
from octgrove.plans.joins import lookup_join

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame, group_pages: int = 100) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every input row of ``page_id, url, html``.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and reader comments. Blocks appear in page order, separated by blank lines, and
    whitespace within a block is collapsed to one space. The text is empty if there is no article
    or the HTML is null. A page whose URL is null or has no host is processed on its own. Duplicate
    rows and duplicate pages each get their text. Each wrapper is inferred from about
    ``group_pages`` pages.
    """
    texts_df = _group_pages_by_host(pages, group_pages).mapInArrow(
        partial(_extract_text_batches, group_pages),
        "page_id long, url string, text string",
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def infer_wrappers(pages: DataFrame, group_pages: int = 100) -> DataFrame:
    """Return ``host, n_pages, wrapper`` with the wrapper expression used for each page group."""
    return _group_pages_by_host(pages, group_pages).mapInArrow(
        partial(_summarize_wrappers, group_pages),
        "host string, n_pages long, wrapper string",
    )


def _group_pages_by_host(pages: DataFrame, group_pages: int) -> DataFrame:
    """Tokenize pages, repartition by ``host`` and ``part``, and sort them deterministically."""
    host = lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host")
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    tokens = apply_text_udf(_tokenize_pages, "string", "html").alias("tokens")
    tokenized_df = pages.select(
        col("page_id").cast("long").alias("page_id"), url, host, tokens
    )
    n_groups = ceil(count("*") / group_pages).alias("parts")
    group_counts_df = pages.select(host).groupBy("host").agg(n_groups)
    joined_df = lookup_join(
        tokenized_df, group_counts_df.filter("parts > 1"), ["host"], "left"
    )
    page_hash = xxhash64("page_id", "url")
    salt = when(col("host") == "", xxhash64(page_hash, "tokens")).otherwise(
        pmod(page_hash, "parts")
    )
    partitioned_df = (
        joined_df.withColumn("part", salt).drop("parts").repartition("host", "part")
    )
    return partitioned_df.sortWithinPartitions(
        "host", "part", "page_id", "url", "tokens"
    )


def _tokenize_pages(pages: pa.Array) -> pa.Array:
    to_json = json.JSONEncoder(ensure_ascii=False, separators=",:").encode
    return pa.array(
        [to_json(tokenize(page)) for page in pages.to_pylist()], pa.string()
    )


def _infer_group_wrappers(
    group_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple[dict, ...], Term]]:
    chunks = (
        batch.slice(start, group_pages)
        for batch in batches
        for start in range(0, len(batch), group_pages)
    )
    rows = itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for _, group in itertools.groupby(rows, itemgetter("host", "part")):
        # Duplicate rows get the same salt, so a group can still be too large to fit in memory.
        for pages in itertools.batched(group, 4 * group_pages):
            yield pages, infer_wrapper(json.loads(page["tokens"]) for page in pages)


def _extract_text_batches(
    group_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages, wrapper in _infer_group_wrappers(group_pages, batches):
        texts = extract_articles(wrapper, len(pages))
        rows = [page | {"text": text} for page, text in zip(pages, texts)]
        yield pa.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)


def _summarize_wrappers(
    group_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages, wrapper in _infer_group_wrappers(group_pages, batches):
        summary = {
            "host": pages[0]["host"],
            "n_pages": len(pages),
            "wrapper": str(wrapper),
        }
        yield pa.RecordBatch.from_pylist([summary])
