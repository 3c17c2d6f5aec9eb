"""Main text of web pages, by the template that the pages of a host share.

Every start tag and every text block of a page is a token, told apart by its path
of elements.  Tokens that occur equally often in every page of a host are
equivalent.  Those of the classes that most pages share, and that nest in each
other, are the host's template; what stands in its slots is the pages' own.  The
article is the slot whose element holds nearly all prose; blocks that are part
of the template are notices and go.  A block is if its class also has the element
around it, which then always holds this text, or if nearly all pages have it.

Occurrence vectors aren't gathered: each token's counts are summed as hashes over
pages, so equal sums mean equal vectors, and a host of any size is
aggregated in parallel.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiez.session import cut_lineage, ship_package

# Tags that are never closed run to the end of the page, so that no part is searched twice.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)[^>]*+(?:>|\Z)"
                   r"|<[!?][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[a-z]+")
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption".split())
# A start tag ends an open element of these.
CLOSES = {**dict.fromkeys("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                          "header hr main nav ol p pre section table ul".split(), {"p"}),
          "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
SCOPES = set("article section div main aside nav header footer table ul ol dl form body".split())
# Elements, and words of their class, id or role, that hold no part of an article.
ASIDE_TAGS = set("head nav aside footer button select svg canvas object audio video menu dialog".split()) | RAW
COMMENT_WORDS = set("comment comments disqus replies reply respond".split())
ADVERT_WORDS = set("ad ads advert adverts advertisement advertising banner promo promoted sponsor sponsored".split())
# Words that also name subjects: inside an article they count alone or beside a word for a part of a page.
SUBJECT_WORDS = set("notice notices promotion related search share sharing social widget".split())
PART_WORDS = set("area articles bar block box button buttons container content form icons items link links list module "
                 "news panel post posts section stories tools wrapper".split())
ASIDE_WORDS = COMMENT_WORDS | ADVERT_WORDS | SUBJECT_WORDS | set(
    "breadcrumb breadcrumbs consent cookie cookies footer login masthead menu modal nav navbar navigation newsletter "
    "popup recommended sidebar signup subscribe toolbar".split())
DEEPEST = 512  # open elements; as in browsers, deeper ones stand beside each other
FREQUENT = 0.5  # share of a host's pages that template tokens are in
NEARLY_ALL = 0.9  # share of a host's pages that have a template block without an element of its own
MOST_PROSE = 0.97  # share of the prose that the article's element holds
# Pages with different articles that it takes to tell a template block from a quotation: with and without an element of its own.
OWN_ELEMENT_PAGES, FIXED_PAGES = 3, 10


class Block:
    """A run of text without a block boundary inside.  ``doubts`` numbers the elements around it that look like asides."""

    __slots__ = ("aside", "doubts", "linked", "path", "text")

    def __init__(self, path: tuple[str, ...], aside: bool, doubts: tuple[int, ...], text: str, linked: bool):
        self.path, self.aside, self.doubts, self.text, self.linked = path, aside, doubts, text, linked


def aside_words(attributes: str, in_article: bool) -> set[str]:
    """The words of an element's class, id and role that mark it as no part of an article."""
    found: set[str] = set()
    for value in NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            words = set(WORDS.findall(name))
            marks = words & ASIDE_WORDS
            if not in_article or not marks <= SUBJECT_WORDS or words <= SUBJECT_WORDS | PART_WORDS:
                found |= marks
    return found


def page_blocks(page: str) -> tuple[list[Block], Counter]:
    """The page's text blocks in order, and how often each path of elements is opened.

    Markup may be broken: an end tag closes what is open inside its element, and is
    ignored if no such element is open.  A form, or an element with a name like "widget",
    is no aside if it holds the page's main element, its only article or most of its prose.
    """
    stack: list[tuple[str, tuple[str, ...], bool, tuple[int, ...], bool]] = [("", (), False, (), False)]
    blocks: list[Block] = []
    opened: Counter = Counter()
    parts: list[str] = []
    holders: dict[str, list[tuple[int, ...]]] = {"article": [], "main": []}
    links = at = doubted = 0
    linked = True
    advert: list = []  # an inline advert's tag, how often it is open, and the elements open around it

    def end_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                _, path, aside, doubts, _ = stack[-1]
                blocks.append(Block(path, aside, doubts, text, linked))
            parts.clear()
        linked = True

    def add(text: str) -> None:
        nonlocal linked
        if text and not advert:
            parts.append(html.unescape(text))
            linked = linked and (links > 0 or not text.strip())

    size = len(page)
    while at < size:
        m = TOKEN.search(page, at)
        if not m:
            add(page[at:])
            break
        add(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[1] else 1
            if advert:
                if tag == advert[0]:
                    advert[1] += -1 if m[1] else 1
                    if not advert[1]:
                        advert.clear()
            elif m[3] and not m[1] and tag not in VOID and not ADVERT_WORDS.isdisjoint(aside_words(m[3], True)):
                advert += [tag, 1, len(stack)]
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if m[1]:
            if any(entry[0] == tag for entry in stack):
                end_block()
                while stack.pop()[0] != tag:
                    pass
                links = 0
                if advert and len(stack) < advert[2]:
                    advert.clear()
            continue
        end_block()
        while len(stack) > 1 and (stack[-1][0] in CLOSES.get(tag, ()) or len(stack) > DEEPEST):
            stack.pop()
        if advert and len(stack) < advert[2]:
            advert.clear()
        _, path, aside, doubts, in_article = stack[-1]
        words = sorted({w for g in NAMES.findall(m[3]) for w in WORDS.findall("".join(g).lower())}) if m[3] else []
        path = (*path, ".".join([tag, *words]))
        opened[path] += 1
        if tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else size
        elif tag not in VOID and not m[3].endswith("/"):
            marks = aside_words(m[3], in_article) if words and tag not in ("html", "body", "article", "main") else set()
            if tag in holders and ASIDE_WORDS.isdisjoint(words):
                holders[tag].append(doubts)
            aside = aside or tag in ASIDE_TAGS or not COMMENT_WORDS.isdisjoint(marks) or tag == "header" and not in_article
            if marks or tag == "form":
                doubted += 1
                doubts = (*doubts, doubted)
            stack.append((tag, path, aside, doubts, in_article or tag in holders))
    end_block()

    held: Counter = Counter()
    for b in blocks:
        if not b.aside and not b.linked:
            for k in (0, *b.doubts):
                held[k] += len(b.text)
    cleared = {k for k, n in held.items() if 2 * n > held[0]}
    for found in holders.values():
        if len(found) == 1:
            cleared.update(found[0])
    for b in blocks:
        b.aside = b.aside or not cleared.issuperset(b.doubts)
    return blocks, opened


def scopes(blocks: list[Block]) -> dict[tuple[str, ...], int]:
    """Characters of prose, without links and asides, inside each element that can hold an article."""
    held: Counter = Counter()
    for b in blocks:
        if not b.aside and not b.linked:
            for k in range(1, len(b.path) + 1):
                if b.path[k - 1].split(".")[0] in SCOPES:
                    held[b.path[:k]] += len(b.text)
    return held


def article_scope(held: dict[tuple[str, ...], int]) -> tuple[str, ...]:
    """The element of the article: ``article`` or ``main`` if it holds half of the prose, else
    the deepest element with nearly all of it."""
    most = max(held.values(), default=0)
    named = [p for p, n in held.items() if 2 * n >= most and p[-1].split(".")[0] in ("article", "main")]
    full = [p for p, n in held.items() if n >= MOST_PROSE * most]
    return max(named or full, key=lambda p: (len(p), held[p], p), default=())


def article_text(page: str | None, scope: str | None, fixed: set[int]) -> str:
    """Blocks of the article's element that are no asides and no part of the template.

    ``scope`` is the element's path in the host's template.  A page without it is read by its own
    elements alone.
    """
    blocks, _ = page_blocks(page or "")
    path = tuple((scope or "").split(">"))
    inside = [b for b in blocks if b.path[:len(path)] == path and not b.aside]
    if not inside:
        path = article_scope(scopes(blocks))
        inside = [b for b in blocks if b.path[:len(path)] == path and not b.aside]
    return " ".join(b.text for b in inside if not fixed or block_token(b) not in fixed)


def block_token(block: Block) -> int:
    return xxhash.xxh64_intdigest(">".join(block.path) + "\n" + block.text) >> 1


def path_token(path: tuple[str, ...]) -> int:
    return xxhash.xxh64_intdigest(">".join(path)) >> 1


def page_tokens(pages: DataFrame) -> DataFrame:
    """``host, token, path, around, times, prose, page, article`` for the distinct tokens of each page of
    ``pages`` (``host, html``).  ``path`` is null for text blocks, which have the token of the element ``around``
    them; ``page`` hashes the page and ``article`` its prose."""
    schema = pa.schema([("host", pa.string()), ("token", pa.int64()), ("path", pa.string()), ("around", pa.int64()),
                        ("times", pa.int64()), ("prose", pa.int64()), ("page", pa.int64()), ("article", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = page.as_py() or ""
                blocks, opened = page_blocks(text)
                held = scopes(blocks)
                key = xxhash.xxh64_intdigest(text) >> 1
                prose = xxhash.xxh64_intdigest(" ".join(b.text for b in blocks if not b.aside)) >> 1
                for path, times in opened.items():
                    name = ">".join(path)
                    rows.append((host, path_token(path), name, None, times, held.get(path, 0), key, prose))
                for (token, around), times in Counter((block_token(b), path_token(b.path)) for b in blocks if not b.aside).items():
                    rows.append((host, token, None, around, times, 0, key, prose))
            columns = zip(*rows, strict=True) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)],
                                             schema=schema)

    return pages.mapInArrow(parse, "host string, token long, path string, around long, times long, prose long, page long, "
                                   "article long")


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, scope, fixed``: the path of the article's element, and the blocks that belong to the template.

    The element is one that stands once in most pages; such tokens are in one
    equivalence class with the page itself, and nest in each other by their paths.
    Over pages with different articles, a block is fixed if it is equivalent to the element
    around it, or if nearly all pages have it.
    """
    tokens = page_tokens(pages)
    # Sums of 31-bit hashes stay in range for four billion pages.
    vector = [F.sum(F.pmod(F.xxhash64("page", "times", F.lit(k)), F.lit(2**31))).alias(f"v{k}") for k in (1, 2)]
    counted = cut_lineage(tokens.groupBy("host", "token").agg(
        F.min("path").alias("path"), F.min("around").alias("around"), F.count(F.lit(1)).alias("pages"), F.sum("times").alias("times"),
        F.sum("prose").alias("prose"), F.approx_count_distinct("article").alias("articles"), *vector)
        .where("path IS NOT NULL OR articles > 1"))
    # Each page has one root element or none; the most frequent path counts the pages.
    size = counted.where("path IS NOT NULL").groupBy("host").agg(F.max("pages").alias("all"))
    frequent = counted.join(size, "host").where(F.col("pages") >= FREQUENT * F.col("all"))
    once = frequent.where("path IS NOT NULL AND times = pages AND prose > 0")
    most = once.groupBy("host").agg(F.max("prose").alias("most"))
    tag = F.regexp_extract("path", r"([a-z0-9]+)[^>]*$", 1)
    named = tag.isin("article", "main") & (2 * F.col("prose") >= F.col("most"))
    order = F.struct(named.cast("int"), F.size(F.split("path", ">")), "prose", "path")
    scope = (once.join(most, "host").where(named | (F.col("prose") >= MOST_PROSE * F.col("most")))
             .groupBy("host").agg(F.max_by("path", order).alias("scope")))
    elements = frequent.where("path IS NOT NULL").select("host", F.col("token").alias("around"), "v1", "v2", "pages", F.lit(True).alias("own"))
    shared = frequent.where(f"path IS NULL AND articles >= {OWN_ELEMENT_PAGES}").join(elements, ["host", "around", "v1", "v2", "pages"], "left")
    fixed = (shared.where(F.col("own") | (F.col("articles") >= FIXED_PAGES) & (F.col("pages") >= NEARLY_ALL * F.col("all")))
             .groupBy("host").agg(F.collect_list("token").alias("fixed")))
    return scope.join(fixed, "host", "left")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the page's article, and add ``n_chars``.

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by one space in page order.  A null, empty or
    textless page has an empty text.  Pages without a host count as one host.  Other
    columns stay; ``text`` and ``n_chars`` are replaced.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    pages = pages.withColumn("_host", host)
    templates = cut_lineage(host_templates(pages.select(F.col("_host").alias("host"), F.col("html").cast("string"))))

    @F.pandas_udf("string")
    def article(page: pd.Series, scope: pd.Series, fixed: pd.Series) -> pd.Series:
        texts = []
        for p, s, f in zip(page, scope, fixed, strict=True):
            texts.append(article_text(p, s, set(f.tolist()) if f is not None else set()))
        return pd.Series(texts, dtype=object)

    templates = templates.select(F.col("host").alias("_host"), F.col("scope").alias("_scope"), F.col("fixed").alias("_fixed"))
    return (pages.join(templates, "_host", "left").withColumn("text", article(F.col("html").cast("string"), "_scope", "_fixed"))
            .withColumn("n_chars", F.length("text").cast("long")).drop("html", "_host", "_scope", "_fixed"))
