"""Main text of web pages, with page templates deduced from pages of the same site.

Pages of a site are compared in groups. Tokens (tags, and texts between them, each with the
element around it) that occur equally often on every page of a group form an equivalence class.
A class is valid if its tokens keep one order throughout, and if its repeats nest in one slot of
the class of tokens that every page has once. The valid classes are the group's template; what
is left are the slots that each page fills. Of these, the main text is what stands in the
article, outside of elements that serve other ends.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import join_checked, stored

#: Pages and characters of html that are compared at once, on average.
GROUP_PAGES, GROUP_CHARS = 32, 16 << 20
#: Markup. What is not closed ends with the page, and a tag at the next ``<`` at the latest, so that
#: no part of a page is read again for each tag before it.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|svg|iframe|select)\b"
    r"[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+[\"']?)>?", re.DOTALL | re.IGNORECASE)
ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp "
                   "small span strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, and names of classes, ids and roles that say the same.
OTHER_ENDS = frozenset("nav footer aside button dialog menu head".split())
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsored sponsor promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer "
    "contentinfo complementary search sidebar aside widget notice notices cookie cookies consent "
    "gdpr alert popup modal overlay newsletter subscribe subscription signup login comment "
    "comments respond reply replies disqus share sharing social related recommended".split())
ADVERTS = frozenset("ad ads adv advert adverts advertisement sponsored".split())
#: First words of names that tell what an element has beside its text.
BESIDE = frozenset("has with without no not is hide show".split())
MAIN = frozenset(["article", "main"])
#: Headings stay in an article though all articles of a site have them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _serves_other_ends(attributes: str, article: bool) -> bool:
    """Whether an element's class, id or role says that it holds no main text.

    A name tells by its first or last word (``cookie-notice``, ``left-sidebar``), or by one for
    adverts anywhere. ``has-sidebar`` and the like say what stands beside, and the header of an
    article belongs to it.
    """
    for m in ROLE.finditer(attributes):
        for name in " ".join(filter(None, m.groups())).split():
            words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
            if not words or words[0] in BESIDE:
                continue
            told = {words[0], words[-1], "".join(words)} & OTHER_NAMES | ADVERTS.intersection(words)
            if told - ({"header", "masthead"} if article else set()):
                return True
    return False


class Element(NamedTuple):
    """An open element: whether it lies in an article, and serves other ends within the article or
    around it; and the number of the form around it, from 1."""

    tag: str
    article: bool = False
    other: bool = False
    around: bool = False
    form: int = 0


class Block(NamedTuple):
    """A text block: its token's number, its text, and what its element says."""

    token: int
    text: str
    article: bool
    other: bool
    around: bool


def blocks(page: str) -> tuple[list[tuple], list[Block]]:
    """Tokens of a page, and its text blocks.

    A block ends at tags other than inline ones. Character references are decoded and white
    space becomes single spaces. A form serves other ends unless it holds a title or an article:
    then it is a frame around the page.
    """
    tokens, found, parts = [], [], []
    stack, opened, frames = [Element("")], Counter(), {0}

    def close():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            tokens.append((stack[-1].tag, text))
            found.append((len(tokens) - 1, text, stack[-1]))

    at, forms = 0, 0
    for m in MARKUP.finditer(page):
        parts.append(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            # Followed only from one that serves other ends until that one is closed.
            if tag in VOID or not opened[tag] and (
                    m[2] or not _serves_other_ends(m[4], stack[-1].article)):
                continue
        close()
        if m[2]:
            while opened[tag]:
                last = stack.pop().tag
                opened[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option", "a") and stack[-1].tag == tag:
                opened[stack.pop().tag] -= 1
            _, article, other, around, form = stack[-1]
            if tag == "form":
                forms += 1
                form = forms
            if tag in MAIN or tag == "h1":
                frames.add(form)
            if tag in MAIN and not article:
                article, other, around = True, False, around or other
            elif tag not in MAIN and tag not in ("html", "body"):
                other = (other or tag in OTHER_ENDS or tag == "header" and not article
                         or _serves_other_ends(m[4], article))
            stack.append(Element(tag, article, other, around, form))
            opened[tag] += 1
        tokens.append((stack[-1].tag, "/" + tag if m[2] else "<" + tag))
    parts.append(page[at:])
    close()
    return tokens, [Block(n, text, e.article, e.other or e.form not in frames, e.around)
                    for n, text, e in found]


def template(pages: list[list[tuple]]) -> set[tuple]:
    """Tokens of the valid equivalence classes of some pages."""
    vectors: dict[tuple, list[int]] = defaultdict(lambda: [0] * len(pages))
    for i, tokens in enumerate(pages):
        for token, n in Counter(tokens).items():
            vectors[token][i] = n
    classes = defaultdict(set)
    for token, vector in vectors.items():
        if all(vector):
            classes[tuple(vector)].add(token)
    once = classes.pop((1,) * len(pages), set())

    def in_order(members: set[tuple]) -> bool:
        pattern = None
        for tokens in pages:
            own = [t for t in tokens if t in members]
            pattern = pattern or own[:len(members)]
            if own != pattern * (len(own) // len(members)):
                return False
        return True

    def nested(members: set[tuple]) -> bool:
        slots = set()
        for tokens in pages:
            slot = None
            for t in tokens:
                slot = t if t in once else slot
                if t in members:
                    slots.add(slot)
        return len(slots) == 1

    valid = set(once) if in_order(once) else set()
    for members in classes.values():
        if in_order(members) and nested(members):
            valid |= members
    return valid


def main_texts(pages: list[str], min_pages: int = 4) -> list[str]:
    """Main text of each of some pages of one site.

    Pages that share half of their own blocks with an earlier one are copies, which teach nothing
    about the template; without ``min_pages`` others no text is taken for template. Blocks that most
    pages have are nobody's own.
    """
    parsed = [blocks(p) for p in pages]
    texts = [{b.text for b in found if not b.other and not b.around} for _, found in parsed]
    holders = Counter(text for page in texts for text in page)
    learned, seen = [], []
    for (tokens, _), page in zip(parsed, texts):
        own = {text for text in page if 2 * holders[text] <= len(pages)}
        if own and all(2 * len(own & s) < min(len(own), len(s)) for s in seen):
            seen.append(own)
            learned.append(tokens)
    constant = template(learned) if len(learned) >= min_pages else set()
    out = []
    for tokens, found in parsed:
        slots = [b for b in found if not b.other and (
            tokens[b.token] not in constant or b.article and tokens[b.token][0] in HEADINGS)]
        main = [b for b in slots if b.article and not b.around]
        if not main:
            # Either there is no article, or all stand in elements that serve other ends.
            main = max([b for b in slots if not b.around and not b.article],
                       [b for b in slots if b.article], key=lambda x: sum(len(b.text) for b in x))
        out.append("\n".join(b.text for b in main))
    return out


def extract_main_text(pages: DataFrame, group_pages: int = GROUP_PAGES,
                      group_chars: int = GROUP_CHARS) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks of the text are joined by newlines. A site's pages are dealt by a hash into groups of
    about ``group_pages`` pages and at most about ``group_chars`` characters, so that a large
    site takes many tasks. A null or empty html, and a page without main text, give an empty
    text; pages without a url are compared with each other; repeated rows each get a row.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1),
                      F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html",
                        host.alias("host"))
    sizes = stored(rows.groupBy("host").agg(F.greatest(
        F.ceil(F.count("*") / group_pages),
        F.ceil(F.coalesce(F.sum(F.length("html")), F.lit(0)) / group_chars), F.lit(1))
        .alias("groups")), "hosts")
    dealt = join_checked(rows, sizes, "host").withColumn(
        "group", F.pmod(F.xxhash64("page_id", "url"), "groups")).drop("groups")

    def extract(group: pd.DataFrame) -> pd.DataFrame:
        texts = main_texts([h or "" for h in group.html])
        return pd.DataFrame({"page_id": group.page_id, "url": group.url, "text": texts})

    out = dealt.groupBy("host", "group").applyInPandas(
        extract, "page_id string, url string, text string")
    return out.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))
