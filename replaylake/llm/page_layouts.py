"""Generate labelled training pages by placing words from a corpus into random layouts.

The article text is known by construction, so the labels do not depend on any markup heuristic. Like real sites,
layouts may or may not use semantic tags and descriptive class names, and some of these are misleading.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

# Class names that sites commonly use for each page component.
_CLASS_NAMES_BY_ROLE = {
    "article": "article post entry story hentry blog-post news-item page document",
    "body": "content body text prose entry-content post-body article-body story-text rich-text",
    "title": "title headline entry-title post-title article-title page-title heading",
    "lead": "entry-header post-header article-header page-header intro",
    "byline": "byline author post-meta entry-meta meta dateline",
    "main": "main content main-content primary page-content",
    "frame": "page wrapper container layout row site app inner grid",
    "header": "header site-header masthead banner topbar branding logo",
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs pagination toc tabs links",
    "notice": "notice cookie cookies consent cookie-banner alert modal popup dialog disclaimer gdpr",
    "advert": "ad ads advert adverts advertisement ad-slot promo sponsor sponsored",
    "sidebar": "sidebar side aside complementary secondary rail widget-area",
    "widget": "widget box module panel card",
    "share": "share social sharing follow tags",
    "related": "related recommended more popular next teasers",
    "comments": "comments comment-list discussion replies responses reviews thread",
    "comment": "comment reply response review comment-body",
    "form": "newsletter subscribe signup search login respond",
    "footer": "footer site-footer colophon contentinfo copyright legal bottom",
}
_STYLE_CLASS_NAMES = "clearfix col wide left right active dark small flex top open media item block".split()
_ALL_CLASS_NAMES = " ".join(_CLASS_NAMES_BY_ROLE.values()).split() + _STYLE_CLASS_NAMES


def generate_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate a random page from ``words`` and return its HTML and main text."""
    generator = _PageGenerator(words, seed)
    return generator.page(), "\n".join(generator.main_lines)


class _PageGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._draw = random.Random(seed)
        self.main_lines = []
        self._tag_rate, self._name_rate = self._draw.choice(
            [(1, 0.1), (0.9, 0.9), (0.5, 0.7), (0, 1), (0, 0)]
        )
        self._wrap_rate = self._draw.choice([0, 0, 0.15, 0.15, 1])
        self._is_terse = self._chance(0.08)

    def page(self) -> str:
        layout_sample = self._draw.random()
        if layout_sample < 0.03:
            return self._draw.choice(
                [self._menu, self._footer, self._notice, self._advert]
            )()
        if layout_sample < 0.08:
            return self._paragraphs(
                self._draw.randint(1, 3), self._draw.choice(["p", "p", "div"])
            )
        if layout_sample < 0.11:
            return self._draw.choice(
                ["{}", "<article>{}</article>", "<main>{}</main>"]
            ).format(self._kept(1, 60))
        if layout_sample < 0.14:
            return self._box("article", "article", self._never_closed())
        if layout_sample < 0.22:
            return self._main()
        top = self._some(
            (self._notice, 0.3),
            (self._header, 0.7),
            (self._menu, 0.6),
            (self._advert, 0.3),
        )
        columns = [self._main(), self._some((self._sidebar, 0.5))]
        columns_template = (
            "<table><tr><td>{}<td>{}</table>" if self._chance(0.1) else "{}{}"
        )
        middle = self._framed(columns_template.format(*self._draw.sample(columns, 2)))
        bottom = self._some(
            (self._comments, 0.1),
            (self._form, 0.2),
            (self._footer, 0.85),
            (self._notice, 0.15),
        )
        body = self._framed(
            top + middle + bottom, "form" if self._chance(0.2) else "div"
        )
        return (
            f"<html><body{self._attributes(None, 0.4)}>{body}</body></html>"
            if self._chance(0.7)
            else body
        )

    def _main(self) -> str:
        wrap_article = self._chance(0.6)
        before = self._some(
            (self._menu, 0.15), (self._advert, 0.1), (self._blurb, 0.15 * wrap_article)
        )
        article = self._article()
        if wrap_article:
            article = self._box(
                "section" if self._chance(0.15) else "article",
                "article",
                article,
                noise=0.5,
            )
        after = self._some(
            (self._related, 0.25),
            (self._teaser, 0.2),
            (self._comments, 0.3),
            (self._form, 0.1),
        )
        content = before + article + after
        return (
            self._box("main", "main", content)
            if self._chance(0.6 if wrap_article else 0.9)
            else content
        )

    def _article(self) -> str:
        title_tag = self._draw.choice(["h1"] * 6 + ["h2"] * 2 + [None])
        header = (
            f"<{title_tag}{self._attributes('title')}>{self._kept(1, 12)}</{title_tag}>"
            if title_tag
            else ""
        )
        header += self._some((lambda: self._box("p", "byline", self._kept(2, 8)), 0.3))
        if title_tag and self._chance(0.3):
            header = self._box("header", "lead", header)
        tag = "div" if self._chance(0.12) else "p"
        body = self._paragraphs(self._draw.randint(1, 6), tag)
        for _ in range(self._draw.choice([0, 0, 1, 2])):
            section = f"<h2>{self._kept(1, 6)}</h2>" if self._chance(0.85) else ""
            section += self._paragraphs(self._draw.randint(1, 3), tag)
            section_id = "-".join(self._draw.sample(_ALL_CLASS_NAMES, 2))
            body += (
                f'<section id="{section_id}">{section}</section>'
                if self._chance(self._tag_rate)
                else section
            )
        if self._chance(0.4):
            body = self._framed(self._box("div", "body", body), noise=0)
        return (
            header
            + body
            + self._some(
                (self._share, 0.2), (self._comments, 0.12), (self._comment, 0.06)
            )
        )

    def _paragraphs(self, count: int, tag: str) -> str:
        def make_paragraph() -> str:
            return f"<{tag}>{self._kept(1, 120)}</{tag}>"

        def make_callout() -> str:
            templates = "<blockquote>{}</blockquote> <blockquote><p>{}</p></blockquote> <pre>{}</pre> <div>{}</div>"
            templates += (
                " <h3>{}</h3> <figure><img><figcaption>{}</figcaption></figure>"
            )
            return self._draw.choice(templates.split()).format(self._kept(2, 50))

        def make_list() -> str:
            outer, inner = self._draw.choice(
                [("ul", "<li>"), ("ol", "<li>"), ("dl", "<dd>"), ("table", "<tr><td>")]
            )
            inner += "<p>" * self._chance(0.3)
            return f"<{outer}>{self._several(lambda: inner + self._kept(1, 30), 1, 4)}</{outer}>"

        def make_passage() -> str:
            inserts = (
                (self._advert, 0.1),
                (self._menu, 0.05),
                (self._share, 0.05),
                (self._related, 0.02),
            )
            boilerplate = self._some(
                *inserts,
                (self._sidebar, 0.015),
                (self._form, 0.015),
                (self._notice, 0.015),
            )
            block = self._draw.choices(
                [make_paragraph, make_callout, make_list], [8, 2, 1]
            )[0]()
            return (
                self._box("div", "body", block)
                if self._chance(self._wrap_rate)
                else block
            ) + boilerplate

        return self._several(make_passage, count, count)

    def _never_closed(self) -> str:
        """Generate malformed markup whose unclosed tags nest each paragraph inside the previous one."""
        return self._several(lambda: f"<div>{self._kept(5, 60)}", 2, 40)

    def _header(self) -> str:
        tag = self._draw.choice(["h1", "h1", "div", "p"])
        site_name = self._draw.choice([self._link, self._text])(1, 4)
        content = f"<{tag}>{site_name}</{tag}>" + self._some(
            (self._blurb, 0.3), (self._menu, 0.5)
        )
        return self._box(
            "header",
            "header",
            content if self._chance(0.75) else site_name,
            is_told=tag == "h1",
        )

    def _menu(self) -> str:
        return self._box("nav" if self._chance(0.8) else "div", "menu", self._links(3))

    def _notice(self) -> str:
        return self._box("div", "notice", self._remark(), is_told=True)

    def _advert(self) -> str:
        return self._box("div", "advert", self._remark(), is_told=True)

    def _sidebar(self) -> str:
        def make_widget() -> str:
            heading = f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.5)
            content = (
                heading
                + self._draw.choice(
                    [self._blurb, self._blurb, self._teaser, lambda: self._links(8)]
                )()
            )
            return (
                self._box("section", "widget", content)
                if self._chance(0.4)
                else content
            )

        return self._box(
            "aside", "sidebar", self._several(make_widget, 1, 3), is_told=True
        )

    def _share(self) -> str:
        return self._box(
            "footer" if self._chance(0.3) else "div", "share", self._links(2)
        )

    def _related(self) -> str:
        content = (
            self._links(10) if self._chance(0.6) else self._several(self._teaser, 1, 3)
        )
        return self._box(
            self._draw.choice(["aside", "section", "div"]),
            "related",
            self._heading() + content,
        )

    def _teaser(self) -> str:
        link = self._link(2, 10)
        tag = self._draw.choice(["h2", "h3", "h3", "h4", None])
        return self._box(
            "article",
            "widget",
            f"<{tag}>{link}</{tag}>{self._blurb()}" if tag else link,
        )

    def _comments(self) -> str:
        entries = self._several(lambda: self._comment(is_told=False), 1, 4)
        content = self._heading() + entries + self._some((self._form, 0.2))
        return self._box("section", "comments", content, is_told=True)

    def _comment(self, is_told: bool = True) -> str:
        author = (
            f"<div>{self._draw.choice([self._link, self._text])(1, 5)}</div>"
            * self._chance(0.5)
        )
        body = (
            self._several(lambda: f"<p>{self._text(2, 100)}</p>", 1, 2)
            if self._chance(0.8)
            else self._text(2, 60)
        )
        return self._box(
            self._draw.choice(["article", "article", "div", "li"]),
            "comment",
            author + body,
            is_told,
        )

    def _form(self) -> str:
        return f"<form{self._attributes('form')}>{self._remark()}<input></form>"

    def _footer(self) -> str:
        copyright_sign = "&copy; " * self._chance(0.6)
        line = self._draw.choice(["{}", "<p>{}</p>"]).format(
            copyright_sign + self._text(2, 25)
        )
        return self._box(
            "footer",
            "footer",
            self._some((self._menu, 0.3)) + line,
            is_told=not copyright_sign,
        )

    def _heading(self) -> str:
        tag = self._draw.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._text(1, 3)}</{tag}>" * self._chance(0.5)

    def _blurb(self) -> str:
        return f"<p>{self._text(2, 40)}</p>"

    def _remark(self) -> str:
        return (
            self._several(self._blurb, 1, 2) if self._chance(0.5) else self._text(1, 40)
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in range(self._draw.randint(1, 6))]
        if self._chance(0.1):
            links[-1] = self._text(1, max_words)
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.55)
            else " | ".join(links)
        )

    def _link(self, fewest: int, most: int) -> str:
        return f'<a href="/">{self._text(fewest, most)}</a>'

    def _text(self, fewest: int, most: int) -> str:
        return escape(" ".join(self._run(fewest, most)))

    def _kept(self, fewest: int, most: int) -> str:
        """Generate an article block, which may contain a link, and record its text in ``main_lines``."""
        words = (self._run(1, 3) if self._is_terse else self._run(fewest, most)) + [
            "©"
        ] * self._chance(0.01)
        self.main_lines.append(" ".join(words))
        words = list(map(escape, words))
        if len(words) > 4 and self._chance(0.2):
            words[1] = f'<a href="/">{words[1]}'
            words[self._draw.randint(1, 4)] += "</a>"
        return " ".join(words)

    def _run(self, fewest: int, most: int) -> list[str]:
        length = round(fewest * (most / fewest) ** self._draw.random() ** 0.6)
        start = self._draw.getrandbits(32)
        words = [self._words[(start + i) % len(self._words)] for i in range(length)]
        words[-1] += "." * self._chance(0.8 if most > 20 else 0.15)
        return words

    def _box(
        self,
        tag: str,
        role: str,
        content: str,
        is_told: bool = False,
        noise: float = 0.0,
    ) -> str:
        """Wrap ``content`` in an element. ``is_told`` forces a class name unless the tag identifies the role."""
        tag = tag if self._chance(self._tag_rate) else "div"
        require_class = is_told and tag not in ("aside", "footer", "header")
        return f"<{tag}{self._attributes(role, noise, require_class)}>{content}</{tag}>"

    def _framed(self, content: str, tag: str = "div", noise: float = 0.4) -> str:
        return (
            f"<{tag}{self._attributes('frame', noise)}>{content}</{tag}>"
            if self._chance(0.4)
            else content
        )

    def _attributes(
        self, role: str | None, noise: float = 0.0, require_class: bool = False
    ) -> str:
        """Generate an optional class attribute, adding a distractor like ``sidebar-right`` at the ``noise`` rate."""
        if not require_class and not self._chance(self._name_rate):
            return ""
        names = [self._draw.choice(_CLASS_NAMES_BY_ROLE[role].split())] if role else []
        names += [self._draw.choice(_STYLE_CLASS_NAMES)] * self._chance(0.3)
        names += [
            f"{self._draw.choice(_ALL_CLASS_NAMES)}-{self._draw.choice(_STYLE_CLASS_NAMES)}"
        ] * self._chance(noise)
        return f' class="{" ".join(names)}"'

    def _some(self, *builders: tuple[Callable[[], str], float]) -> str:
        return "".join(
            builder() for builder, probability in builders if self._chance(probability)
        )

    def _several(self, builder: Callable[[], str], fewest: int, most: int) -> str:
        return "".join(builder() for _ in range(self._draw.randint(fewest, most)))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
