"""Main text of web pages by deducing each site's template from its pages.

Tokens of a page are its containers (elements that hold blocks, named by their
path) and its texts.  Tokens that occur equally often on
every page of a site form an equivalence class.  Classes that many pages share
are the site's template, each nested in a container of a class found before it.
What the template leaves open are slots; the main text is the content of all
slots but small ones outside the article or main element.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.llm.tables import corpus_table, keep_table

#: A class belongs to the template if at least this share of the site's pages, and this many, have its tokens.
SHARE, PAGES = 0.3, 3
#: A text is the template's only if more pages have it than not: a few articles may share a sentence.
TEXT_SHARE = 0.5
#: A slot outside the article element is the article's too if it holds this share of the text in slots.
SLOT = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(button|select|datalist)\b(?:(?!<button|<select|<datalist).)*?</\2\s*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.I | re.S)
_CONTAINERS = set("html body main article section div nav header footer aside form ul ol dl table figure fieldset details "
                  "dialog menu blockquote".split())
_BLOCKS = _CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr pre hr address caption figcaption summary".split())
#: Elements, and whole class names, ids or roles, that mark what is not the article.
_ASIDE = set("nav header footer aside form menu dialog select button".split())
_ASIDE_NAME = re.compile(r"(?:^|\s)(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal"
                         r"|nav\w*|menu|breadcrumbs?|sidebar|side|header|footer|comments?|replies|respond|share|social|related"
                         r"|newsletter|subscribe|widget)(?=$|\s)", re.I)
#: Elements that are no article however much of the page's text they hold.
_FRAME = re.compile(r"!(?:nav|header|footer|menu|select|button)[./]")
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CONTENT = re.compile(r"/(?:article|main)(?:\.[^/]*)?/")


def _container(tag: str, attributes: str) -> str:
    """Name of a container in paths; a leading ! marks one that seems to be no part of the article."""
    names = {k.lower(): v.strip("\"'") for k, v in _NAME.findall(attributes)} if attributes.strip() else {}
    apart = tag in _ASIDE or any(_ASIDE_NAME.search(v) for v in names.values())
    kind = ".".join([tag, *sorted(re.sub(r"[/=\d]+", "", names.get("class", "")).split())])
    return ("!" if apart and tag not in ("html", "body", "article", "main") else "") + kind


def page_blocks(page: str) -> tuple[list[str], list[tuple[str, str]]]:
    """Paths of the containers opened, and (path, text) of every block in page order.

    References are decoded and white space becomes single spaces; blocks without
    text are left out.
    """
    opened, blocks, parts = [], [], []
    stack, paths = [], ["/"]

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((paths[-1], text))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        tag = (token[4] or "").lower()
        if tag in ("br", "td", "th"):
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        end_block()
        if tag not in _CONTAINERS:
            continue
        if not token[3]:
            stack.append(tag)
            paths.append(f"{paths[-1]}{_container(tag, token[5])}/")
            opened.append(paths[-1])
        elif tag in stack:
            depth = len(stack) - 1 - stack[::-1].index(tag)
            del stack[depth:], paths[depth + 1:]
    parts.append(page[at:])
    end_block()
    return opened, blocks


def article_blocks(blocks: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The blocks that may be the article's: those outside marked containers.

    The mark does not count for a container that holds the page's only article
    or main element or, where there is none, most of the page's text.
    """
    if not any("!" in path for path, _ in blocks):
        return blocks
    content = [b for b in blocks if _CONTENT.search(b[0])]
    held: dict[str, int] = defaultdict(int)
    if not any("!" not in path for path, _ in content):
        for path, text in content or blocks:
            for mark in re.finditer("!", path):
                outer = path[:path.index("/", mark.start()) + 1]
                if _CONTENT.search(path, len(outer) - 1) or not (content or _FRAME.search(outer)):
                    held[outer] += len(text)
    total = sum(len(text) for _, text in content or blocks)
    wide = {path for path, n in held.items() if 2 * n > total}
    return [(path, text) for path, text in blocks
            if all(path[:path.index("/", mark.start()) + 1] in wide for mark in re.finditer("!", path))]


def _text_token(path: str, text: str) -> str:
    return f"{path}={xxhash.xxh64_hexdigest(text)}"


def page_tokens(page: str) -> dict[str, list[int]]:
    """Every token's number of occurrences and the characters of text in it that may be the article's."""
    opened, blocks = page_blocks(page)
    tokens: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for path in opened:
        tokens[path][0] += 1
    blocks = article_blocks(blocks)
    for path, text in blocks:
        while path != "/":
            tokens[path][1] += len(text)
            path = path[:path.rindex("/", 0, -1) + 1]
    for path, text in blocks:
        token = tokens[_text_token(path, text)]
        token[0] += 1
        token[1] += len(text)
    return tokens


def _likeness_mark(tokens: dict[str, list[int]]) -> int:
    """A number that two pages share as often as they share text: the hash of one text, drawn by length."""
    texts = [(-math.log((xxhash.xxh64_intdigest(token) + 1) / 2 ** 64) / chars, token)
             for token, (_, chars) in tokens.items() if "=" in token]
    return xxhash.xxh64_intdigest(min(texts)[1]) >> 1 if texts else 0


def site_templates(pages: DataFrame) -> DataFrame:
    """(site, classes) from (site, page): the equivalence classes that enough of a site's pages share.

    Copies and near copies of a page count once, so what they have in common is
    not taken for the template.  Equal occurrence vectors are told by a hash over
    (page, count), combined by exclusive or.  It is built up in every task, so a
    site with very many pages is never gathered.
    """
    def read(batches):
        for batch in batches:
            found: dict[tuple, tuple[int, int]] = {}
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = page_tokens(page)
                mark = _likeness_mark(tokens)
                for token, (count, chars) in [("", (1, 0)), *tokens.items()]:
                    known = found.get((site, token, mark), (0, 0))
                    found[site, token, mark] = max(known[0], count), max(known[1], chars)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([k[i] for k in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))),
                 *(pa.array([v[i] for v in found.values()], pa.int64()) for i in range(2))],
                ["site", "token", "mark", "count", "chars"])

    tokens = (pages.mapInArrow(read, "site string, token string, mark long, count long, chars long")
              .groupBy("site", "token", "mark").agg(F.max("count").alias("count"), F.max("chars").alias("chars"))
              .groupBy("site", "token").agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("mark", "count")).alias("vector"),
                                            F.sum("chars").alias("chars"), F.max("count").alias("most"))
              .where(F.col("pages") >= PAGES))
    tokens = keep_table(tokens, "site-tokens")
    sizes = tokens.where("token = ''").select("site", F.col("pages").alias("site_pages"))
    enough = F.when(F.col("token").contains("="), F.col("pages") > TEXT_SHARE * F.col("site_pages")) \
        .otherwise(F.col("pages") >= SHARE * F.col("site_pages"))
    return (tokens.where("token <> ''").join(sizes, "site").where(enough)
            .groupBy("site", "vector", "pages").agg(F.collect_list(F.struct("token", "chars", "most")).alias("tokens"))
            .groupBy("site").agg(F.collect_list(F.struct("pages", "tokens")).alias("classes")))


def _outer(path: str) -> list[str]:
    """The path and those of all containers around it."""
    return [path[:at.end()] for at in re.finditer("/", path)][1:]


class Template:
    """Nested classes of a site: its containers, its fixed texts, and the characters that its slots hold."""

    def __init__(self, classes: list[dict]):
        self.containers, self.texts, self.chars, self.repeated = {"/"}, set(), {}, set()
        for group in sorted(classes, key=lambda c: -c["pages"]):
            for token in sorted(group["tokens"], key=lambda t: len(t["token"])):
                path, _, text = token["token"].partition("=")
                outer = path if text else path[:path.rindex("/", 0, -1) + 1]
                if outer not in self.containers:
                    continue
                if not text:
                    self.containers.add(path)
                    self.chars[path] = self.chars.get(path, 0) + token["chars"]
                    if token["most"] > 1:
                        self.repeated.add(path)
                elif len(group["tokens"]) > 1:
                    self.texts.add(token["token"])
                    for path in _outer(path):
                        self.chars[path] = self.chars.get(path, 0) - token["chars"]

    def extract(self, page: str) -> str:
        """The texts in the article's slots.

        An article or main element that stands once on a page and has most of the
        slots' text is a hint: small slots outside it are no part of the article.
        """
        _, blocks = page_blocks(page)
        blocks = [(p, t) for p, t in article_blocks(blocks) if _text_token(p, t) not in self.texts]
        own: dict[str, int] = defaultdict(int)
        for path, text in blocks:
            for outer in _outer(path) or ["/"]:
                own[outer] += len(text)
        total, all_own = max(self.chars.values(), default=0), sum(len(t) for _, t in blocks)

        def share(path: str) -> float:
            return self.chars[path] / total if total > 0 and path in self.chars else own[path] / all_own

        homes = tuple(p for p in own if _CONTENT.fullmatch(p, p.rindex("/", 0, -1) if p != "/" else 0)
                      and p not in self.repeated and share(p) > 0.5)
        around = {outer for home in homes for outer in _outer(home)}
        loose = {p: sum(len(t) for q, t in blocks if q == p) / all_own for p in around.intersection(p for p, _ in blocks)}
        return "\n\n".join(t for p, t in blocks if not homes or p.startswith(homes)
                           or (loose[p] if p in loose else share(p)) >= SLOT)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The page's own columns as the struct ``page``, with its main ``text``.

    Null or empty pages have an empty text.  Pages without a host in their
    address are one site.  A site with fewer than PAGES pages has no template;
    its pages are read by their elements alone.
    """
    site = F.coalesce(F.regexp_extract(F.col(url_col), r"//([^/:?#]+)", 1), F.lit(""))
    source = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    templates = keep_table(site_templates(pages.select(site.alias("site"), source.alias("source"))), "site-templates")
    keep = [c for c in pages.columns if c != html_col]
    given = pages.select(F.struct(*keep).alias("page"), site.alias("site"), source.alias("source"))
    schema = T.StructType([given.schema["page"], T.StructField("text", T.StringType())])

    def read(batches):
        known: dict[str, Template] = {}
        for batch in batches:
            texts = []
            for site, source, classes in zip(*(batch.column(k) for k in (1, 2, 3))):
                if (name := site.as_py()) not in known:
                    known[name] = Template(classes.as_py() or [])
                texts.append(known[name].extract(source.as_py()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "text"])

    return given.join(templates, "site", "left").select("page", "site", "source", "classes").mapInArrow(read, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    found = extract_main_text(corpus_table(spark, tables_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
