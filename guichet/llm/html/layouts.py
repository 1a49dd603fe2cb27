"""Synthetic labelled pages for bootstrapping an extractor before real labels are available.

Each page embeds an article of random words in typical site boilerplate. Pages vary in the signals
they provide (semantic tags, descriptive class names, or neither), so that a model trained on them
does not overfit to any single one.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from guichet.llm.html.features import NAME_GROUPS


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate ``html`` and main ``text`` for `num_pages` pages, each determined by its seed."""

    def generate_batches(batches):
        for batch in batches:
            markup, texts = zip(
                *(_PageGenerator(seed).page() for seed in batch["id"].to_pylist())
            )
            yield pa.record_batch({"html": markup, "text": texts})

    seeds_df = spark.range(first_seed, first_seed + num_pages, numPartitions=4)
    return seeds_df.mapInArrow(generate_batches, "html string, text string")


class _PageGenerator:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.semantic = self.draw.choice([0, 0.5, 1])
        self.telling = self.draw.choice([0, 0.7, 1, 1])
        self.naming = self.draw.choice([0, 0.9, 1, 1, 1, 1])
        self.wordiness = self.draw.choice([8, 30, 60, 120])
        self.names: dict[str, str] = {}
        self.blocks: list[str] = []

    def page(self) -> tuple[str, str]:
        headline = self.words(2, 12)
        site = self.words(1, 3)
        titles = [
            headline,
            f"{headline} | {site}",
            f"{site}: {headline}",
            self.words(2, 8),
            site,
        ]
        [title] = self.draw.choices(titles, [6, 6, 3, 3, 1])
        article = self.article(headline) if self.chance(0.96) else ""
        main_column = self.some(0.2, self.menu, self.advert, self.notice) + article
        main_column += self.some(0.3, self.meta, self.sidebar, self.advert, self.form)
        main_column += self.some(0.5, self.comments)
        if self.chance(0.6):
            main_column = self.part("content", main_column, "main", role="column")
        columns = [
            self.some(0.25, self.sidebar),
            main_column,
            self.some(0.5, self.sidebar),
        ]
        layout = "".join(columns)
        if self.chance(0.1):
            layout = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        elif self.chance(0.1):
            layout = f'<div class="with-sidebar">{layout}</div>'
        header = self.some(0.7, lambda: self.masthead(site), self.menu)
        body = (
            self.some(0.2, self.notice)
            + header
            + self.some(0.3, self.advert)
            + self.nest(layout)
        )
        body = self.nest(
            body + self.some(0.9, self.footer) + self.some(0.2, self.notice)
        )
        if self.chance(0.03):
            body = f"<form><input>{body}</form>"
        elif self.chance(0.12):
            title = title * self.chance(0.5)
            body = self.nest(article)
        if self.chance(0.15):
            body = "<div>" * self.draw.randrange(40) + body
        return f"<title>{title}</title><body>{body}</body>", "\n\n".join(self.blocks)

    def article(self, headline: str) -> str:
        header = ""
        if self.chance(0.8):
            self.blocks.append(headline)
            header = self.element(
                self.draw.choice(["h1"] * 6 + ["h2", "h2", "div"]), headline
            )
            header += self.some(0.25, self.meta) + self.some(
                0.15, lambda: self.kept("p", 8, 40)
            )
            if self.chance(0.25):
                header = self.part("header", header, "header", role="lead")
        tag = self.draw.choice(["p"] * 8 + ["div", ""])
        start_tag = f'{tag} class="{self.token()}"' if tag and self.chance(0.2) else tag
        if self.chance(0.3):
            section_tag = self.draw.choice(["section", "div"])
            section_tag += self.name("content", "part") * self.chance(0.4)
            heading_prob = self.draw.choice([0, 0.8])
            body = self.repeat(
                2, 4, lambda: self.section(section_tag, start_tag, heading_prob)
            )
        else:
            body = self.repeat(
                1, self.draw.choice([1, 4, 12, 30]), lambda: self.passage(start_tag)
            )
        if self.chance(0.4):
            body = self.nest(self.part("content", body, role="body"))
        body += self.some(0.15, self.meta, self.sidebar, self.comments, self.form)
        if self.chance(0.15):
            return header + body
        outer_tag = self.draw.choice(["article"] * 3 + ["main"])
        return self.part("content", header + body, outer_tag, role="article")

    def section(self, section_tag: str, start_tag: str, heading_prob: float) -> str:
        heading = self.some(heading_prob, lambda: self.kept("h2", 1, 8))
        body = self.repeat(
            1, self.draw.choice([1, 3, 12]), lambda: self.passage(start_tag)
        )
        return self.element(section_tag, heading + body) + self.some(
            self.telling / 2, self.advert
        )

    def passage(self, start_tag: str) -> str:
        def make_table_row() -> str:
            return self.element("tr", self.repeat(2, 4, lambda: self.kept("td", 1, 5)))

        def make_list_items() -> str:
            return self.repeat(2, 6, lambda: self.kept("li", 1, 20))

        factories = [
            lambda: self.kept(self.draw.choice(["h2", "h3"]), 1, 8),
            lambda: self.kept(self.draw.choice(["pre", "blockquote", "h2"]), 3, 30),
            lambda: self.element("blockquote", self.kept("p", 5, 40)),
            lambda: self.element("figure", self.kept("figcaption", 3, 15)),
            lambda: self.element("ul", make_list_items()),
            lambda: self.element("table", self.repeat(1, 4, make_table_row)),
        ]
        passage = self.kept(
            start_tag, 1, self.draw.choice([6, self.wordiness, self.wordiness])
        )
        passage += self.some(0.2, self.draw.choice(factories))
        return passage + self.some(
            0.02, self.advert, self.advert, self.sidebar, self.form
        )

    def kept(self, start_tag: str, min_words: int, max_words: int) -> str:
        words = self.words(min_words, max_words).split()
        self.blocks.append(" ".join(words))
        if len(words) > 3 and self.chance(0.25):
            link_start = self.draw.randrange(len(words) - 2)
            words[link_start] = f'<a href="">{words[link_start]}'
            words[min(link_start + self.draw.randrange(8), len(words) - 2)] += "</a>"
        return (
            self.element(start_tag, " ".join(words))
            if start_tag
            else f"{' '.join(words)}<hr>"
        )

    def masthead(self, site: str) -> str:
        name = self.draw.choice([site, f'<a href="">{site}</a>'])
        logo = self.element(self.draw.choice(["h1", "div", "div", "p"]), name)
        extras = self.some(0.4, lambda: self.filler(3, 12), self.menu, self.form)
        return self.part("header", logo + extras, "header")

    def menu(self) -> str:
        return self.part("menu", self.links(2), "nav")

    def footer(self) -> str:
        content = self.some(0.5, lambda: self.links(3)) + self.repeat(1, 2, self.filler)
        return self.part("footer", content, "footer")

    def sidebar(self) -> str:
        def make_teaser() -> str:
            return self.element(
                "div", self.element("h4", self.link(10)) + self.filler(5, 30)
            )

        def make_widget() -> str:
            factories = [
                lambda: self.links(10),
                lambda: self.repeat(1, 4, make_teaser),
                self.filler,
            ]
            return self.nest(
                self.some(0.7, self.caption) + self.draw.choice(factories)()
            )

        return self.part("sidebar", self.repeat(1, 2, make_widget), "aside")

    def advert(self) -> str:
        return self.part("advert", self.filler(1, 30) + self.some(0.5, self.link))

    def notice(self) -> str:
        return self.part("notice", self.filler(8, 60) + self.some(0.5, self.link))

    def meta(self) -> str:
        return self.part("meta", f"{self.words(1, 2)} {self.repeat(1, 4, self.link)}")

    def form(self) -> str:
        return self.element(
            "form", self.some(0.6, self.caption, self.filler) + "<input>"
        )

    def comments(self) -> str:
        tag = self.draw.choice(["div", "div", "li", "article"])
        has_author = self.chance(0.85)
        has_links = self.chance(0.5)

        def make_comment() -> str:
            author = (
                self.part("meta", self.link(2) if has_links else self.words(1, 4))
                * has_author
            )
            body = self.repeat(1, 2, lambda: self.element("p", self.words(3, 80)))
            content = author + body + self.link(1) * has_links
            return self.element(f"{tag}{self.name('comment', 'remark')}", content)

        thread = self.nest(self.repeat(1, self.draw.choice([3, 12]), make_comment))
        return self.part("comment", self.some(0.7, self.caption) + thread, "section")

    def part(self, group: str, content: str, tag: str = "div", role: str = "") -> str:
        """Wrap `content` in an element that may have a semantic tag or a descriptive class name."""
        if tag != "div" and self.chance(self.semantic):
            include_class = tag == "section" or self.chance(0.5)
            return self.element(tag + self.name(group, role) * include_class, content)
        return self.element(f"div{self.name(group, role)}", content)

    def name(self, group: str, role: str) -> str:
        keyword = self.draw.choice(NAME_GROUPS[f"{group}_name"].split())
        prefix = self.draw.choice(["", "", "", "site-", "post-", "main-"])
        class_name = prefix + keyword if self.chance(self.telling) else self.token()
        attribute = f' class="{class_name}"' if self.chance(self.naming) else ""
        return self.names.setdefault(role or group, attribute)

    def links(self, max_words: int) -> str:
        if self.chance(0.3):
            return self.repeat(2, 8, lambda: f"{self.link(max_words)} | ")
        return self.element(
            "ul", self.repeat(2, 8, lambda: f"<li>{self.link(max_words)}")
        )

    def link(self, max_words: int = 4) -> str:
        return f'<a href="">{self.words(1, max_words)}</a> '

    def caption(self) -> str:
        return self.element(self.draw.choice(["h2", "h3", "h4"]), self.words(1, 4))

    def filler(self, min_words: int = 3, max_words: int = 50) -> str:
        words = self.words(min_words, max_words)
        return self.draw.choice([f"<p>{words}</p>", f"<div>{words}</div>", f"{words} "])

    def nest(self, content: str) -> str:
        while self.chance(0.35):
            content = self.element(f'div class="{self.token()}"', content)
        return content

    def element(self, start_tag: str, content: str) -> str:
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def some(self, probability: float, *factories) -> str:
        return "".join(factory() for factory in factories if self.chance(probability))

    def repeat(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self.draw.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.token() for _ in range(self.draw.randint(min_words, max_words))
        )

    def token(self) -> str:
        return "".join(
            self.draw.choices(string.ascii_lowercase, k=self.draw.randint(3, 7))
        )

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
