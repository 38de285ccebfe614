"""Main text of web pages, with boilerplate found by a suffix array over the pages of each host."""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import written
from chainlake.llm.shingles import windows
from chainlake.llm.suffixes import suffix_order

#: Comments and raw-text elements, which are passed over; tags; text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*+(?:>|\Z)|([^<]++|<)",
    re.S | re.I,
)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and names in their class, id or role, that hold no main text.
ASIDE = set("nav header footer aside form button select dialog menu head".split())
ASIDE_WORD = r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|comments?|replies|sidebar|menu|navigation|breadcrumbs?|newsletter|share|social)"
#: Whole names only, after any others but those that say it is beside or absent: a wrapper called has-sidebar or no-comments holds the page's text.
ASIDE_NAME = re.compile(
    r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"[^\"]*?|'[^']*?|)(?<![^\s\"'=])(?:(?!(?:has|no|non|not|with|without|hide|hides|is|under|beside)[-_])[a-z0-9]+[-_]+)*"
    + ASIDE_WORD
    + r"(?:[-_](?:" + ASIDE_WORD + r"|area|bar|block|box|buttons?|container|form|icons?|items?|links?|list|popup|section|widget|wrap|wrapper|\d+))*(?![^\s\"'>/])",
    re.I,
)
#: Elements whose end tag may be left out, and that end when one of these starts. A paragraph ends with any block.
ENDED_BY = {
    "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
}
#: Elements that hold the main text whatever they are called.
WHOLE = set("html body main article".split())
#: Why text is dropped: for the name of an element around it, or for its kind.
BY_NAME, BY_KIND = 1, 2
MAIN, OPEN = 1, 0


def page_blocks(source: str) -> list[tuple[int, str]]:
    """Blocks of text in page order, each marked ``MAIN`` (in an article) or ``OPEN`` (in no known region).

    Once a page has an article, text outside it is dropped. Menus, headers, footers and the like
    are dropped everywhere, but an element's name doesn't count if it holds the page's first article. Line breaks are white space; other tags than inline ones end a block.
    """
    blocks: list[tuple[int, str]] = []
    stack: list[tuple[str, int, bool]] = []  # element, dropped, in an article
    text: list[str] = []

    def end_block() -> None:
        joined = " ".join("".join(text).split())
        if joined:
            blocks.append((MAIN if stack and stack[-1][2] else OPEN, joined))
        text.clear()

    for m in MARKUP.finditer(source):
        closing, name, attributes, plain = m[2], (m[3] or "").lower(), m[4], m[5]
        dropped, inside = (stack[-1][1], stack[-1][2]) if stack else (0, False)
        if plain is not None:
            if not dropped:
                text.append(html.unescape(plain))
        elif name == "br":
            text.append(" ")
        elif name:
            if name not in INLINE:
                end_block()
                if not closing:
                    while (at := _ended(stack, name)) is not None:
                        del stack[at:]
                    dropped, inside = (stack[-1][1], stack[-1][2]) if stack else (0, False)
            if closing:
                at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if at is not None:
                    end_block()
                    del stack[at:]
            elif name not in VOID and name not in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                named = name not in WHOLE and attributes and ASIDE_NAME.search(attributes)
                aside = BY_KIND if name in ASIDE else BY_NAME if named else 0
                if name in ("article", "main"):
                    if dropped == BY_NAME and not inside and all(kind != MAIN for kind, _ in blocks):
                        stack = [(element, 0, within) for element, _, within in stack]
                        dropped = 0
                    inside = True
                if name not in INLINE or aside:
                    stack.append((name, max(dropped, aside), inside))
            elif attributes and ASIDE_NAME.search(attributes):
                stack.append((name, max(dropped, BY_NAME), inside))
    end_block()
    found = any(kind == MAIN for kind, _ in blocks)
    return [b for b in blocks if b[0] == MAIN] if found else blocks


def _ended(stack: list[tuple[str, int, bool]], start: str) -> int | None:
    """Place of the innermost block on the stack if it ends where an element called ``start`` begins."""
    at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
    ends = at is not None and (stack[at][0] == "p" or start in ENDED_BY.get(stack[at][0], ()))
    return at if ends else None


def page_runs(words: np.ndarray, pages: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of ``depth`` words that stays within a page, and its 64-bit hash. Words are given as 32-bit hashes."""
    hashes = windows(words.astype(np.uint32).astype(np.uint64), depth).view(np.int64)
    starts = np.flatnonzero(pages[: len(hashes)] == pages[depth - 1 :])
    return starts, hashes[starts]


def count_holders(words: np.ndarray, pages: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each different run of ``depth`` words, and how many pages hold it.

    A suffix array over the pages, laid end to end, brings equal runs together, those of one page side by side.
    """
    starts, hashes = page_runs(words, pages, depth)
    if not len(starts):
        return hashes, starts
    order, rank = suffix_order(words, depth)
    hash_at = np.zeros(len(words), np.int64)
    hash_at[starts] = hashes
    inside = np.zeros(len(words), bool)
    inside[starts] = True
    order = order[inside[order]]
    new_run = np.append(True, np.diff(rank[order]) != 0)
    new_page = new_run | np.append(True, np.diff(pages[order]) != 0)
    first = np.flatnonzero(new_run)
    return hash_at[order[first]], np.add.reduceat(new_page.astype(np.int64), first)


def without_runs(count: int, starts: np.ndarray, depth: int) -> np.ndarray:
    """True for each of ``count`` words that none of the runs of ``depth`` words from ``starts`` on covers."""
    change = np.zeros(count + 1, int)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + depth, -1)
    return np.cumsum(change[:-1]) == 0


def main_texts(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_tokens: int = 8,
    min_pages: int = 3,
    bucket_pages: int = 2000,
    article_share: float = 0.8,
    min_articles: int = 5,
) -> DataFrame:
    """Main text of every page: its blocks in order, joined by an empty line.

    Runs of ``min_tokens`` words or more that the pages of a host share are boilerplate: they are removed and the unique runs stay.
    On pages without an article, ``min_pages`` pages with a run are enough. Articles may quote each other, so from them only text of the host's
    template goes: what ``article_share`` of its different articles hold, and ``min_articles`` at least. An article that would lose more than half of its
    words is a version of others and stays whole.

    The pages of a host are dealt into buckets of about ``bucket_pages``; a suffix array over each finds its repeated runs, and the pages that hold a
    run are counted over all buckets, so what is removed doesn't depend on their number. Copies of an article count once in a bucket, and template text must
    be in every bucket, with half of ``article_share`` at least.

    Pages that repeat an id are taken one by one, and an empty table gives no rows.
    Null html counts as empty and gives an empty text. Returns ``id_col, url, text, n_chars``.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            blocks = [page_blocks(h) for h in b["html"]]
            is_open = [bool(x) and x[0][0] == OPEN for x in blocks]
            yield b[["row", "id", "url", "host"]].assign(blocks=[[t for _, t in x] for x in blocks], is_open=is_open)

    def laid_out(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(group["words"].to_list()), np.repeat(np.arange(len(group)), group["words"].map(len))

    def count_runs(group: pd.DataFrame) -> pd.DataFrame:
        host, is_open, bucket, buckets = group[["host", "is_open", "bucket", "buckets"]].iloc[0]
        if not is_open:
            group = group[~group["words"].map(np.ndarray.tobytes).duplicated()]
        runs, holders = count_holders(*laid_out(group), min_tokens)
        enough = holders >= (0 if is_open else article_share / 2 * len(group))
        return pd.DataFrame({"run": runs[enough], "pages": holders[enough]}).assign(
            host=host, is_open=is_open, bucket=bucket, buckets=buckets, of=len(group)
        )

    def unique_runs(group: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame()
        words, page = laid_out(group)
        starts, hashes = page_runs(words, page, min_tokens)
        left = without_runs(len(words), starts[np.isin(hashes, common["run"].to_numpy())], min_tokens)
        if not group["is_open"].iloc[0]:
            left |= (np.bincount(page, left) < np.bincount(page) / 2)[page]
        kept, end = [], 0
        for blocks in group["blocks"]:
            texts = []
            for block in blocks:
                parts = block.split(" ")
                start, end = end, end + len(parts)
                texts.append(" ".join(itertools.compress(parts, left[start:end])))
            kept.append([t for t in texts if t])
        return group[["id", "url"]].assign(blocks=kept)

    kind = pages.schema[id_col].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        host.alias("host"),
        F.coalesce(html_col, F.lit("")).alias("html"),
    )
    parsed = written(rows.mapInPandas(parse, f"row long, id {kind}, url string, host string, blocks array<string>, is_open boolean"), "blocks")
    # Small tables are written, so that Spark knows their size and doesn't shuffle the texts to join them.
    site = ["host", "is_open"]
    buckets = written(parsed.groupBy(*site).agg(F.ceil(F.count("*") / bucket_pages).alias("buckets")), "buckets")
    words = F.transform(F.split(F.array_join("blocks", " "), " "), lambda word: F.hash(word))
    dealt = parsed.where(F.size("blocks") > 0).join(buckets, site).withColumn("bucket", F.pmod(F.xxhash64("row"), F.col("buckets"))).withColumn("words", words)
    place = [*site, "bucket"]
    counts = "host string, is_open boolean, bucket long, buckets long, run long, pages long, of long"
    runs = written(dealt.select(*place, "buckets", "words").groupBy(*place).applyInPandas(count_runs, counts), "runs")
    held = runs.groupBy(*site, "run").agg(F.sum("pages").alias("pages"), F.sum("of").alias("of"), (F.count("*") == F.max("buckets")).alias("everywhere"))
    of_template = F.col("everywhere") & (F.col("pages") >= min_articles) & (F.col("pages") >= article_share * F.col("of"))
    shared = held.where(F.when(F.col("is_open"), F.col("pages") >= min_pages).otherwise(of_template))
    common = written(runs.join(shared.select(*site, "run"), [*site, "run"], "left_semi").select(*place, "run"), "common-runs")
    sites = common.select(*site).distinct()
    cleaned = (
        dealt.join(sites, site, "left_semi")
        .groupBy(*place)
        .cogroup(common.groupBy(*place))
        .applyInPandas(unique_runs, f"id {kind}, url string, blocks array<string>")
    )
    text = F.array_join("blocks", "\n\n")
    # Empty pages are in no bucket, so they join the pages of sites without boilerplate.
    untouched = parsed.where(F.size("blocks") == 0).union(parsed.where(F.size("blocks") > 0).join(sites, site, "left_anti").select(parsed.columns))
    return untouched.select("id", "url", "blocks").union(cleaned).select(
        F.col("id").alias(id_col), "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars")
    )
