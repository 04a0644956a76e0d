"""Main-text extraction from HTML using per-host voting on the content path.

Pages on a site share a template, so their articles have the same DOM path. On a single page, a long
comment thread or sidebar can outscore a short article. Each page therefore votes for the path of
its best container, and text is extracted from the host's consensus path. Voting also detects
boilerplate insets such as notices and adverts: nested paths whose text repeats across articles.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.joins import salted_lookup
from skyledger.llm.markup import Element, Page
from skyledger.llm.text import iter_texts
from skyledger.runtime import stage, union_all

# A nested path is boilerplate if it averages at least this many articles per distinct text.
# So is text that appears in an unnamed sibling container of at least this many articles.
_MIN_ARTICLES_PER_INSET = 5
_INSETS_TYPE = pa.list_(pa.struct({"inset": pa.int64(), "wording": pa.int64()}))
_VOTE_TYPE = pa.struct(
    {
        "path": pa.string(),
        "digest": pa.int64(),
        "score": pa.int64(),
        "insets": _INSETS_TYPE,
        "siblings": pa.list_(pa.int64()),
    }
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host name of a URL, or null if it has none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
    return F.nullif(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(""))


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return the page count (``n_rows``) and content ``paths`` per ``host``, most votes first.

    A path needs at least ``min_votes`` and ``min_share`` of its host's votes, so a site can have up
    to ``1 / min_share`` templates. Ties are broken by highest total score, then by path name. Pages
    without prose do not vote, and pages with the same text at a path count as one vote, so neither
    duplicate pages nor a site-wide notice can dominate a host's result.

    ``insets`` holds hashes of nested paths that have recurring text and appear in at least
    ``min_share`` of the host's articles. A shared passage among ordinary paragraphs does not count.
    """
    return _count_votes(_compute_votes(pages), min_votes, min_share)


def _compute_votes(pages: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_VOTE_TYPE))
    def find_best_container(markup: pa.Array) -> pa.Array:
        return pa.array(list(map(_compute_page_vote, iter_texts(markup))), _VOTE_TYPE)

    with_host = pages.select(extract_host("url").alias("host"), "html").dropna(
        subset="host"
    )
    max_aggs = (
        F.max(f"best.{name}").alias(name) for name in ("score", "insets", "siblings")
    )
    votes = (
        with_host.select("host", find_best_container("html").alias("best"))
        .groupBy("host", "best.path", "best.digest")
        .agg(F.count("*").alias("pages"), *max_aggs)
    )
    return stage(votes.drop("digest"), "ballots")


def _count_votes(votes: DataFrame, min_votes: int, min_share: float) -> DataFrame:
    vote_counts = votes.groupBy("host", "path").agg(
        F.count("*").alias("votes"),
        *(F.sum(name).alias(name) for name in ("pages", "score")),
    )
    vote_counts = stage(vote_counts, "votes")
    hosts = vote_counts.groupBy("host").agg(
        F.sum("pages").alias("n_rows"),
        F.sum(F.when(F.col("path").isNotNull(), F.col("votes"))).alias("cast"),
    )
    ranked = F.sort_array(
        F.collect_list(F.struct(-F.col("votes"), -F.col("score"), "path"))
    )
    content_paths = (
        vote_counts.where(F.col("path").isNotNull() & (F.col("votes") >= min_votes))
        .join(hosts, "host")
        .where(F.col("votes") >= min_share * F.col("cast"))
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )
    insets = _find_inset_paths(votes, hosts, min_share)
    return (
        hosts.drop("cast")
        .join(content_paths, "host", "left")
        .join(insets, "host", "left")
    )


def _find_inset_paths(
    votes: DataFrame, hosts: DataFrame, min_share: float
) -> DataFrame:
    return (
        _count_inset_texts(votes)
        .groupBy("host", "inset")
        .agg(F.sum("articles").alias("articles"), F.count("*").alias("wordings"))
        .where(F.col("articles") >= _MIN_ARTICLES_PER_INSET * F.col("wordings"))
        .join(hosts, "host")
        .where(F.col("articles") >= min_share * F.col("cast"))
        .groupBy("host")
        .agg(F.collect_list("inset").alias("insets"))
    )


def _count_inset_texts(votes: DataFrame) -> DataFrame:
    return (
        votes.select("host", "pages", F.inline("insets"))
        .groupBy("host", "inset", "wording")
        .agg(F.count("*").alias("articles"), F.sum("pages").alias("pages"))
    )


def _count_sibling_texts(votes: DataFrame) -> DataFrame:
    """Count sibling texts; flag as ``repeated`` those in many articles or all of a rare path's."""
    article_counts = votes.groupBy("host", "path").agg(F.count("*").alias("articles"))
    rare_paths = article_counts.where(
        F.col("articles").between(2, _MIN_ARTICLES_PER_INSET - 1)
    )
    text_counts = (
        votes.select("host", "path", "pages", F.explode("siblings").alias("wording"))
        .groupBy("host", "path", "wording")
        .agg(F.count("*").alias("articles"), F.sum("pages").alias("pages"))
        .where(F.col("pages") > 1)
        .join(
            rare_paths.withColumn("always", F.lit(True)),
            ["host", "path", "articles"],
            "left",
        )
    )
    is_frequent = F.col("articles") >= _MIN_ARTICLES_PER_INSET
    return text_counts.withColumn("repeated", is_frequent | F.col("always").isNotNull())


def _find_shared_texts(votes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Find text hashes (``wording``) on multiple pages of a host; ``repeated`` marks boilerplate.

    Hashes shared only by duplicates of one article are included so the join can salt those keys.
    """
    insets = (
        _count_inset_texts(votes)
        .where(F.col("pages") > 1)
        .join(
            hosts.select("host", F.explode("insets").alias("inset")), ["host", "inset"]
        )
        .withColumn("repeated", F.col("articles") > 1)
    )
    return (
        union_all([insets, _count_sibling_texts(votes)])
        .groupBy("host", "wording")
        .agg(F.sum("pages").alias("n_rows"), F.max("repeated").alias("repeated"))
    )


def _with_repeated_hashes(pages: DataFrame, shared_texts: DataFrame) -> DataFrame:
    """Add a ``repeats`` column with each page's boilerplate text hashes, or null if it has none."""

    @F.arrow_udf("array<long>")
    def hash_texts(markup: pa.Array, paths: pa.Array, insets: pa.Array) -> pa.Array:
        hashes = map(
            _hash_page_texts, iter_texts(markup), paths.to_pylist(), insets.to_pylist()
        )
        return pa.array(list(hashes), pa.list_(pa.int64()))

    keyed_pages = pages.withColumn("page", F.xxhash64("page_id", "url", "html"))
    text_hashes = keyed_pages.where("templated").select(
        "host",
        "page",
        F.explode(hash_texts("html", "paths", "insets")).alias("wording"),
    )
    join_key = F.struct("host", "wording").alias("key")
    lookup = shared_texts.select(join_key, "n_rows", "repeated")
    repeats = (
        salted_lookup(text_hashes.select("*", join_key), lookup, "key", F.col("page"))
        .where("repeated")
        .groupBy("host", "page")
        .agg(F.collect_set("wording").alias("repeats"))
    )
    return keyed_pages.join(stage(repeats, "repeats"), ["host", "page"], "left")


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Extract the main ``text`` of each full ``html``, with ``page_id``, ``url`` and ``n_chars``.

    Uses the host's first matching path from ``select_content_paths``, falling back to the page's
    own best path. ``path`` is the path used, and ``by_consensus`` is false for the fallback. Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    removed. Character references are decoded and blocks are joined by a single space. Articles
    split across unnamed sibling containers are merged, excluding the host's boilerplate containers.

    Null or empty HTML returns empty text, and malformed HTML is parsed on a best-effort basis.
    Pages whose ``url`` is null or has no host are processed independently. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result_type = pa.struct(
            {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
        )
        for batch in batches:
            template_cols = (batch[name].to_pylist() for name in ("paths", "repeats"))
            records = map(_extract_page_text, iter_texts(batch["html"]), *template_cols)
            results = pa.array(list(records), result_type)
            yield batch.select(["page_id", "url"]).append_column("found", results)

    with_host = pages.select(
        F.col("page_id").cast("long"), "url", "html", extract_host("url").alias("host")
    )
    votes = _compute_votes(pages)
    hosts = stage(_count_votes(votes, min_votes, min_share), "hosts")
    shared_texts = stage(_find_shared_texts(votes, hosts), "wordings")
    template_flags = shared_texts.groupBy("host").agg(
        F.max("repeated").alias("templated")
    )
    enriched = salted_lookup(
        with_host, hosts.join(template_flags, "host", "left"), "host", F.col("page_id")
    )
    enriched = _with_repeated_hashes(enriched, shared_texts)
    extracted = enriched["page_id", "url", "html", "paths", "repeats"].mapInArrow(
        extract,
        "page_id long, url string, found struct<text: string, path: string, by_consensus: boolean>",
    )
    n_chars = F.length("found.text").cast("long").alias("n_chars")
    return extracted[
        "page_id", "url", "found.text", n_chars, "found.path", "found.by_consensus"
    ]


def _compute_page_vote(
    markup: str,
) -> tuple[str | None, int, int, list[tuple[int, int]], list[int]]:
    page = Page(markup)
    if (best := page.best()) is None:
        return None, 0, 0, [], []
    containers = page.run_of(best)
    short_insets = (
        inset
        for inset in page.insets(containers).items()
        if 2 * len(inset[1]) < best.prose
    )
    insets = [
        (path_hash, _hash_text(text, path_hash)) for path_hash, text in short_insets
    ]
    siblings = sorted(set(_hash_sibling_texts(page, containers).values()))
    return (
        best.path,
        _hash_text(page.text_of([best])),
        round(best.score),
        insets,
        siblings,
    )


def _hash_sibling_texts(page: Page, containers: list[Element]) -> dict[Element, int]:
    return {
        sibling: _hash_text(text, sibling.path_hash)
        for sibling, text in page.siblings(containers).items()
    }


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _hash_page_texts(
    markup: str, winners: list[str] | None, insets: list[int] | None
) -> list[int]:
    page = Page(markup)
    containers, _, by_consensus = _locate_article(page, winners)
    inset_texts = page.insets(containers) if by_consensus and insets else {}
    inset_hashes = [
        _hash_text(text, path_hash)
        for path_hash, text in inset_texts.items()
        if path_hash in insets
    ]
    return [*inset_hashes, *_hash_sibling_texts(page, containers).values()]


def _extract_page_text(
    markup: str, winners: list[str] | None, repeats: list[int] | None
) -> tuple[str, str | None, bool]:
    page = Page(markup)
    containers, path, by_consensus = _locate_article(page, winners)
    repeated_hashes = set(repeats or ())
    inset_texts = page.insets(containers) if repeated_hashes else {}
    excluded_paths = {
        path_hash
        for path_hash, text in inset_texts.items()
        if _hash_text(text, path_hash) in repeated_hashes
    }
    sibling_hashes = _hash_sibling_texts(page, containers) if repeated_hashes else {}
    content = [
        container
        for container in containers
        if sibling_hashes.get(container) not in repeated_hashes
    ]
    return page.text_of(content, excluded_paths), path, by_consensus


def _locate_article(
    page: Page, winners: list[str] | None
) -> tuple[list[Element], str | None, bool]:
    """Return the article's containers, their path, and whether it was chosen by host consensus."""
    best = page.best()
    if best is None:
        return [], None, False
    for path in winners or ():
        containers = page.at(path)
        if containers and not _is_template_mismatch(containers, best, winners):
            return containers, path, True
    return page.at(best.path), best.path, False


def _is_template_mismatch(
    containers: list[Element], best: Element, winners: list[str]
) -> bool:
    """Check whether a consensus path matches by coincidence while the article is elsewhere."""
    if best.is_titled_article:
        return not any(
            container.is_titled_article or container.score > best.score
            for container in containers
        )
    return not any(container.score for container in containers) and best.path in winners
