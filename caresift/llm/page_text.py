"""Extract the main text of web pages by deducing each site's template.

The pages of one host are filled from few templates, whose markup recurs. A
token is an element together with its place in the page. Tokens that occur
equally often on every page of a host form an equivalence class. Spark groups
them by a checksum of their occurrences, so that no task holds a host's pages.
Classes found on most pages are the host's frame. Smaller classes are templates of
their own if they put a slot of changing text beside constant parts and don't lie
in the slot of a larger template. Text lies in the templates' slots. Slots that hold menus, notices, adverts and the
like are dropped, by their names or because their text is mostly links or never
changes. What is left in the slot of the article is the page's text.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresift.session import stored

# Elements that do not end a block of text.
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = set("button datalist form head iframe noscript object script select style svg template textarea title".split())
AROUND = set("aside dialog footer menu nav".split())
MAIN = ("article", "main")
# Words in class, id and role attributes that name something other than the article.
AROUND_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
                   "contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices "
                   "popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# An element that a new one of the same list or table closes, and the elements that shield outer ones.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"})}
LEAST_PAGES = 3  # text counts as fixed only if so many pages repeat it that differ in other text
LEAST_SHARE = 0.01  # of a host's pages; bounds the number of a host's classes
TOKENS = "array<struct<content:bigint,place:string,uses:bigint,chars:bigint,linked:bigint,text:bigint>>"
TEMPLATE = "struct<articles:array<string>,dropped:array<string>>"


def names_other(tag: str, attrs: list, outer: list[str]) -> bool:
    """Whether an element's names say that it is something other than the article.

    ``outer`` has the tags around it. Ids of headings, and inside an article
    those of sections, are made from their text and say nothing. Inside an
    article only a whole name counts, as "share-prices" may be its subject. The
    article itself is known by its tag, whatever its names.
    """
    in_article = any(t in MAIN for t in outer)
    if tag in ("body", "html") or tag in MAIN and "article" not in outer:
        return False
    named = {k: v.lower() for k, v in attrs if k in ("class", "id", "role") and v}
    if tag in HEADINGS or in_article and (tag == "section" or "section" in named.get("class", "").split()):
        named.pop("id", None)
    return bool(AROUND_WORDS & set(re.split(r"\s+" if in_article else r"[^a-z]+", " ".join(named.values()))))


class Page(HTMLParser):
    """A page's blocks of text, each with the place of the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, place, whether its text is dropped
        self.blocks: list[tuple[str, str, int]] = []  # place, text, characters inside links
        self.places: list[str] = []
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not (self.open and self.open[-1][2]):
            self.blocks.append((self.open[-1][1] if self.open else "", text, self.linked))
        self.parts, self.linked = [], 0

    def close_to(self, tags: set[str], shields: set[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in shields:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        named = [v for k, v in attrs if k in ("class", "id", "role") and v]
        if tag == "a":
            self.in_link = True
        if tag in INLINE or tag in VOID and tag != "hr":
            return
        self.end_block()
        if tag == "hr":
            return
        self.close_to({"p"}, {"table", "article", "main", "section", "div", "body"})
        if tag in SIBLINGS:
            self.close_to(*SIBLINGS[tag])
        outer = self.open[-1] if self.open else ("", "", False)
        words = set(re.split(r"[^a-z]+", " ".join(named).lower()))
        in_article = any(t in MAIN for t, _, _ in self.open)
        dropped = (outer[2] or tag in NO_TEXT or tag in AROUND or any(k == "hidden" for k, _ in attrs)
                   or bool(words & AROUND_WORDS) and names_other(tag, attrs, [t for t, _, _ in self.open])
                   or not in_article and (tag == "header" or "header" in words and tag not in MAIN))
        place = "/".join([outer[1], ".".join([tag, *sorted(words - {""})])])
        self.open.append((tag, place, dropped))
        self.places.append(place)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        if any(tag == t for t, _, _ in self.open):
            self.close_to({tag})

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data.strip())


def inside(place: str, outer: str) -> bool:
    return place == outer or place.startswith(outer + "/")


def page_tokens(html: str) -> list[dict]:
    """The page's elements by place: how often they occur, how much text they hold, and its checksum.

    ``content`` is a checksum of the whole page's text, equal for copies of a page.
    """
    page = Page(html)
    content = hash_text("\n".join(f"{place} {text}" for place, text, _ in page.blocks), 0)
    found = {p: {"content": content, "place": p, "uses": 0, "chars": 0, "linked": 0, "text": 0} for p in ["", *page.places]}
    for place in ["", *page.places]:
        found[place]["uses"] += 1
    for place, text, linked in page.blocks:
        own = found[place]
        own["chars"] += len(text)
        own["linked"] += linked
        own["text"] = hash_text(text, own["text"])
    return list(found.values())


def hash_text(text: str, before: int) -> int:
    """A checksum that is the same in every Python process."""
    return int.from_bytes(hashlib.blake2b(f"{before} {text}".encode("utf-8", "replace"), digest_size=7).digest())


def around(place: str) -> list[str]:
    """The place and all places around it, from the inside out."""
    out = [place]
    while place:
        place = place.rpartition("/")[0]
        out.append(place)
    return out


def constant_parts(classes: list) -> set[str]:
    """Places that belong to a template beside its slots of changing text.

    Larger classes come first. What lies in the slot of a valid class is its
    content, so classes in there are no templates.
    """
    changing = {outer for c in classes for p in c["places"] if p["chars"] and not p["fixed"] and 2 * p["linked"] <= p["chars"]
                for outer in around(p["place"])}
    slots: set[str] = set()
    parts: set[str] = set()
    for one in sorted(classes, key=lambda c: (-c["pages"], min(p["place"].count("/") for p in c["places"]))):
        places = [p["place"] for p in one["places"]]
        places = [p for p in places if slots.isdisjoint(around(p))]
        outer = {o for p in places if p in changing for o in around(p)[1:]}
        inner = {p for p in places if p in changing and p not in outer}
        beside = {p for p in places if p not in changing and inner.isdisjoint(around(p))}
        if inner and beside:
            slots |= inner
            parts |= beside
    return parts


def deduce(classes: list) -> dict:
    """A host's templates from its classes of places: where articles lie and which other slots to drop.

    Outer places come first. A place inside an article belongs to it and is
    never dropped, even if its text repeats.
    """
    articles: list[str] = []
    dropped = []
    parts = constant_parts(classes)
    for place, common in sorted(((p, c["common"]) for c in classes for p in c["places"]), key=lambda p: p[0]["place"].count("/")):
        if any(inside(place["place"], a) for a in articles):
            continue
        if place["place"].rpartition("/")[2].split(".")[0] in MAIN:
            if common:
                articles.append(place["place"])
        elif place["chars"] and (2 * place["linked"] > place["chars"] or place["fixed"]):
            if common or not parts.isdisjoint(around(place["place"])):
                dropped.append(place["place"])
    return {"articles": articles, "dropped": dropped}


def main_text(html: str, articles: list[str], dropped: list[str]) -> str:
    """The text of the template's article slot, or of every slot that is not dropped if the page has no article."""
    blocks = Page(html).blocks
    own = [b for b in blocks if any(inside(b[0], a) for a in articles)]
    if not own:  # the page departs from its host's template
        own = [b for b in blocks if re.search(r"/(article|main)\b", b[0])] or [b for b in blocks if b[0] not in dropped]
    return " ".join(text for _, text, _ in own)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    White space inside a block becomes one space, and blocks are joined by one
    space in page order. Null or empty html gives an empty text. Pages without
    a url count as one host. Repeated rows are extracted alike, and other
    columns are ignored.
    """

    @F.pandas_udf(TOKENS)
    def tokens(html: pd.Series) -> pd.Series:
        return pd.Series([page_tokens(h) for h in html.fillna("")])

    @F.pandas_udf(TEMPLATE)
    def template(classes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([deduce(c) for c in classes], columns=["articles", "dropped"])

    @F.pandas_udf("string")
    def text(html: pd.Series, articles: pd.Series, dropped: pd.Series) -> pd.Series:
        known = lambda places: [] if places is None else list(places)
        return pd.Series([main_text(h, known(a), known(d)) for h, a, d in zip(html.fillna(""), articles, dropped)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")
    rows = pages.select("page_id", "url", "html", host)
    # Copies of a page count once, or all their text would look like template.
    used = rows.select("host", F.inline(tokens("html"))).distinct()
    vector = F.sum(F.xxhash64("content", "uses") % (1 << 40)).alias("vector")
    places = stored(used.groupBy("host", "place").agg(  # read twice, while the pages are parsed once
        vector, F.count(F.lit(1)).alias("pages"), F.sum("uses").alias("uses"), F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"), ((F.min("text") == F.max("text")) & (F.count(F.lit(1)) >= LEAST_PAGES)).alias("fixed")))
    # Only places on a fair share of their host's pages can be template; that bounds their number by host.
    sizes = places.filter("place = ''").select("host", F.col("pages").alias("host_pages"))
    common = F.expr("2 * pages > host_pages").alias("common")
    frequent = common | (F.col("pages") >= F.greatest(F.lit(LEAST_PAGES), LEAST_SHARE * F.col("host_pages")))
    classes = (places.join(sizes, "host").filter(frequent).groupBy("host", "vector", "pages", "uses", common)
               .agg(F.collect_list(F.struct("place", "chars", "linked", "fixed")).alias("places")))
    templates = stored(classes.groupBy("host").agg(F.collect_list(F.struct("pages", "common", "places")).alias("classes"))
                       .select("host", template("classes").alias("template")))
    # Read back from storage, the templates have a known size: Spark broadcasts them if they are
    # small, and else exchanges both sides and splits a host with very many pages.
    return rows.join(templates, "host", "left").select(
        "page_id", "url", text("html", "template.articles", "template.dropped").alias("text"))
