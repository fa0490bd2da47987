"""Generate labelled training pages without manual annotation.

Pages with semantic article markup provide weak labels. To cover pages with little or no such markup, corpus texts are
also rendered into random synthetic layouts whose ground-truth labels are known.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

from tillcast.llm.extraction.blocks import Page
from tillcast.llm.extraction.names import (
    ARTICLE_NAMES,
    BOILERPLATE_NAMES,
    BOILERPLATE_NAMES_BY_KIND,
    INLINE_BOILERPLATE_NAMES,
    LAYOUT_WORDS,
    NEUTRAL_NAMES,
)

# (container, item) templates for lists, tables and similar elements inside an article.
_INSET_TEMPLATES = (
    ("<ul>{}</ul>", "<li>{}</li>"),
    ("<ol>{}</ol>", "<li>{}</li>"),
    ("<dl>{}</dl>", "<dd>{}</dd>"),
    ("<table>{}</table>", "<tr><td>{}</td></tr>"),
    ("<table><tbody><tr>{0}</tr><tr>{0}</tr></tbody></table>", "<td>{}</td>"),
    ("<table><thead><tr>{}</tr></thead></table>", "<th>{}</th>"),
    ("<blockquote>{}</blockquote>", "<p>{}</p>"),
    ("<figure>{}</figure>", "<figcaption>{}</figcaption>"),
    ("<pre>{}</pre>", "<code>{}</code><br>"),
)
_FORM_TEMPLATES = ("<form>{}{}</form>{}", "{}<form>{}</form>{}", "{}<form>{}{}</form>")
_BYLINE_TEMPLATES = (
    "<div>{}</div>",
    '<div><a href="/">{}</a></div>',
    "<b>{}</b>",
    "<span>{}</span>",
    "<h4>{}</h4>",
    "",
)
# Prefix that marks article blocks in a synthetic layout; stripped after parsing.
_ARTICLE_MARKER = "\x02"

Example = tuple[Page, list[bool]]


def infer_labels_from_markup(page: Page) -> list[bool]:
    """Flag the blocks in the page's main `article`, excluding boilerplate and nested articles such as comments.

    The main `article` is the one containing the headline or, if there is no headline, the only one outside boilerplate.
    If there is no unique match, all labels are False.
    """
    in_boilerplate = [False]
    for element in page.elements[1:]:
        in_boilerplate.append(
            in_boilerplate[element.parent]
            or not BOILERPLATE_NAMES.isdisjoint(element.names)
        )
    has_headline = page.holds_headline(page.elements[0])
    article_indices = [
        index
        for index, element in enumerate(page.elements)
        if element.tag == "article"
        and (
            page.holds_headline(element) if has_headline else not in_boilerplate[index]
        )
    ]

    in_article = [False]
    for index, element in enumerate(page.elements[1:], 1):
        excluded = element.tag == "article" or not (
            BOILERPLATE_NAMES.isdisjoint(element.names) or page.holds_headline(element)
        )
        in_article.append(
            [index] == article_indices or (in_article[element.parent] and not excluded)
        )
    return [in_article[block.element] for block in page.blocks]


class SyntheticPageGenerator:
    """Generate synthetic pages from `texts`. Articles and boilerplate use the same texts to avoid label leakage."""

    def __init__(self, texts: Sequence[str], seed: int) -> None:
        self._texts = [text.replace(_ARTICLE_MARKER, " ") for text in texts]
        self._random = random.Random(seed)
        self._named_share = self._semantic_share = 1.0

    def example(self) -> Example:
        """Generate a page and its labels. The rate of descriptive tags and classes varies by page and may be zero."""
        choose = self._random.choice
        self._named_share, self._semantic_share = choose(
            (1, 1, 1, 0.7, 0.4, 0, 0)
        ), choose((1, 0.5, 0))
        headline = self._words(2, 12)
        content = self._misnamed(self._article(headline))
        content += self._some(
            sharing=0.2, advert=0.2, comments=0.5, form=0.15, sidebar=0.15
        )
        if self._chance(0.4):
            content = (
                self._some(menu=0.2, advert=0.1) + content + self._some(sidebar=0.2)
            )
            content = self._part(ARTICLE_NAMES[1:], content)
        middle = (
            self._some(sidebar=0.2, advert=0.3)
            + content
            + self._some(sidebar=0.5, advert=0.2)
        )
        middle = self._misnamed(middle)
        top = self._some(notice=0.3, header=0.6, menu=0.7, form=0.15)
        bottom = self._some(footer=0.85, notice=0.2)
        # Some web frameworks wrap most of the page in a form.
        template = (
            choose(_FORM_TEMPLATES)
            if _ARTICLE_MARKER in middle and self._chance(0.1)
            else "{}{}{}"
        )
        body = self._wrapped(template.format(top, self._wrapped(middle), bottom))
        if self._chance(0.2):
            body = self._part(
                choose(list(BOILERPLATE_NAMES_BY_KIND.values()))[1:] + ("<form>",), body
            )
        title = choose(
            (headline, f"{headline} | {self._words(1, 2)}", self._words(1, 8))
        )

        page = Page(
            f"<html><title>{title}</title><body>{body}</body></html>"
            if self._chance(0.9)
            else body
        )
        labels = [block.text.startswith(_ARTICLE_MARKER) for block in page.blocks]
        page.blocks = [
            block._replace(text=block.text.removeprefix(_ARTICLE_MARKER))
            for block in page.blocks
        ]
        return page, labels

    def _article(self, headline: str) -> str:
        choose = self._random.choice
        marker = _ARTICLE_MARKER
        if self._named_share == 1 and self._chance(0.05):
            return ""
        paragraph_template = choose(
            ("<p>{}</p>",) * 6 + ("<div>{}</div>", "{}<br>", "<div><p>{}</p></div>")
        )
        parts = []
        for _ in range(choose((1, 1, 2, 3, 4, 5, 6, 8, 12, 20))):
            link = f' <a href="/">{self._words(1, 4)}</a>' if self._chance(0.15) else ""
            text = marker + (
                self._words(1, 6) if self._chance(0.1) else self._words(60, 300) + link
            )
            text += (
                self._inline_furniture() + choose(("", self._words(1, 60)))
                if self._chance(0.05)
                else ""
            )
            parts.append(
                paragraph_template.format(
                    f"<b>{text}</b>" if self._chance(0.1) else text
                )
            )
            if self._chance(0.25):
                (outer, inner), max_words = choose(_INSET_TEMPLATES), choose((5, 25))
                items = "".join(
                    inner.format(marker + self._words(1, max_words))
                    for _ in range(self._random.randint(1, 5))
                )
                tag = choose(("h2", "h2", "h3", "h4", "blockquote", "pre"))
                parts.append(
                    choose(
                        (
                            outer.format(items),
                            f"<{tag}>{marker}{self._words(1, 14)}</{tag}>",
                        )
                    )
                )
            parts.append(
                self._some(
                    advert=0.1 * self._named_share,
                    sidebar=0.02 * self._named_share,
                    form=0.01,
                )
            )
            if self._chance(0.03):
                parts.append(
                    self._part(NEUTRAL_NAMES, f'<a href="/">{self._words(3, 15)}</a>')
                )

        heading_templates = ("<h1>{}</h1>",) * 5 + (
            "<h2>{}</h2>",
            "<header><h1>{}</h1></header>",
            "",
        )
        heading = choose(heading_templates).format(marker + headline)
        if self._chance(0.1):
            starts = range(0, len(parts), 6)
            parts = [
                f"<section><h2>{marker}{self._words(1, 8)}</h2>{''.join(parts[i:][:6])}</section>"
                for i in starts
            ]
        body = "".join(parts)
        body = (
            self._part(ARTICLE_NAMES[2:] + ("<section>",), body)
            if self._chance(0.25)
            else body
        )
        if heading.startswith("<h1>") and self._chance(0.1):
            return heading + self._part(ARTICLE_NAMES, body)
        article = (
            heading + body + self._some(sharing=0.15, comments=0.15 * self._named_share)
        )
        return self._part(ARTICLE_NAMES, article) if self._chance(0.93) else article

    def _furniture(self, kind: str) -> str:
        choose = self._random.choice
        heading_templates = ("<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>", "") * 4 + (
            "<h1>{}</h1>",
        )
        heading = choose(heading_templates).format(self._words(1, 4))
        snippet = choose(("{}", "<p>{}</p>", '<p>{} <a href="/">…</a></p>')).format(
            self._words(3, choose((15, 30, 70)))
        )
        button = f"<button>{self._words(1, 2)}</button>"
        match kind:
            case "menu" | "sharing":
                content = self._links(2)
            case "header":
                site_name = choose(
                    ("<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>")
                ).format(self._words(1, 3))
                content = (
                    site_name
                    + choose(("", f"<p>{self._words(2, 10)}</p>"))
                    + self._some(menu=0.5)
                )
            case "footer":
                content = choose(("", self._links(3))) + choose(
                    (snippet, f"<p>© {self._words(2, 15)}</p>")
                )
            case "sidebar" if self._chance(0.3):
                teaser = choose(("<article>{}</article>", "<div>{}</div>")).format(
                    '<h3><a href="/">{}</a></h3><p>{}'
                )
                content = heading + self._repeat(
                    2, 5, lambda: teaser.format(self._words(2, 9), self._words(8, 40))
                )
            case "sidebar":
                content = heading + choose(
                    (
                        self._links(9),
                        snippet + self._links(9),
                        f"<p>{self._words(10, 120)}</p>",
                    )
                )
            case "notice":
                content = snippet + choose(("", button))
            case "advert":
                content = choose((snippet, f'<a href="/">{self._words(3, 20)}</a>'))
            case "form":
                content = (
                    choose((heading, snippet))
                    + choose(("", f"<label>{self._words(1, 5)}</label>"))
                    + button
                )
            case _:
                byline = choose(_BYLINE_TEMPLATES)
                named_template = self._part(("comment",), "{}")
                max_comments = choose((3, 6, 12))
                template = choose(
                    (
                        "<div>{}</div>",
                        "<li>{}</li>",
                        "<article>{}</article>",
                        named_template,
                    )
                )
                template = (
                    "{}" if self._named_share == 1 and self._chance(0.2) else template
                )
                content = heading + self._repeat(
                    1,
                    max_comments,
                    lambda: template.format(
                        f"{byline.format(self._words(1, 3))}<p>{self._words(5, 120)}</p>"
                    ),
                )
        return self._part(BOILERPLATE_NAMES_BY_KIND[kind], self._wrapped(content))

    def _inline_furniture(self) -> str:
        choose = self._random.choice
        tag = choose(("span", "span", "a", "small", "ins"))
        template = choose(("{}", "{}", '<a href="/">{}</a>'))
        return f' <{tag} class="{choose(sorted(INLINE_BOILERPLATE_NAMES))}">{template.format(self._words(1, 20))}</{tag}> '

    def _some(self, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        return "".join(map(self._furniture, self._random.sample(kinds, len(kinds))))

    def _part(self, names: Sequence[str], content: str) -> str:
        """Wrap `content` in an element, using one of `names` as its tag or class with probability `_named_share`."""
        choose = self._random.choice
        tags = [name[1:-1] for name in names if "<" in name]
        class_names = [name for name in names if "<" not in name]
        tag = choose(("div",) * 8 + ("section", "td"))
        classes = [choose(NEUTRAL_NAMES)] * self._chance(0.3)
        if self._chance(self._named_share):
            if tags and self._chance(self._semantic_share):
                tag = choose(tags)
            else:
                classes += [choose(class_names)] + [
                    choose(ARTICLE_NAMES[2:])
                ] * self._chance(0.1)
        return f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'

    def _misnamed(self, content: str) -> str:
        """Occasionally wrap content containing the headline in a div with a misleading class such as `has-sidebar`."""
        if f"<h1>{_ARTICLE_MARKER}" in content and self._chance(0.12):
            return f'<div class="has-{self._random.choice(sorted(LAYOUT_WORDS))}">{content}</div>'
        return content

    def _wrapped(self, content: str) -> str:
        return self._part(NEUTRAL_NAMES, content) if self._chance(0.3) else content

    def _links(self, max_words: int) -> str:
        container, item = self._random.choice(
            (("<ul>{}</ul>", "<li>{}</li>"),) * 2 + (("<div>{}</div>", "{} | "),)
        )
        return container.format(
            self._repeat(
                2,
                7,
                lambda: item.format(f'<a href="/">{self._words(1, max_words)}</a>'),
            )
        )

    def _words(self, min_words: int, max_words: int) -> str:
        """Return the HTML-escaped leading words of a random text. A short text may yield fewer than `min_words`."""
        count = self._random.randint(min_words, max_words)
        return escape(
            " ".join(self._random.choice(self._texts).split(maxsplit=count)[:count])
        )

    def _repeat(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
