"""Synthetic labelled pages built from common layouts, for corpora without labelled pages.

The markup mimics typical sites, and the text is placeholder text. Each page is assembled from main
content and boilerplate, so its main text is known by construction. Class and id attributes follow
one of three naming styles: conventional names, random names, or no names. The wrappers around the
main content often have misleading names as well.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Sequence
from random import Random

from addrecon.llm.dom import parse_leaf_blocks

#: Conventional class and id names for each page section.
COMMON_CLASS_NAMES = {
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "advert": "ad ads adsense advert advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "form": "form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social toc",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    "main": "article content entry main post story",
}

#: Sections that can appear anywhere, and those whose names can also be an article's topic.
BOILERPLATE_SECTIONS = [
    section for section in COMMON_CLASS_NAMES if section not in ("header", "main")
]
TOPIC_SECTIONS = [section for section in BOILERPLATE_SECTIONS if section != "comments"]

#: Class names that can appear on any section.
GENERIC_CLASS_NAMES = (
    "area",
    "block",
    "body",
    "box",
    "container",
    "inner",
    "item",
    "list",
    "text",
    "wrap",
)

#: Naming styles, repeated in proportion to their sampling weights.
NAMING_STYLES = ("usual",) * 6 + ("meaningless",) * 3 + ("absent",)

#: In all templates, {s} is a few words, {m} a sentence and {l} a paragraph.
ARTICLE_TEMPLATES = (
    *["<p>{l}</p>"] * 12,
    *["<p>{m}</p>"] * 4,
    "<p>{s}</p>",
    '<p>{m} <a href="/">{s}</a> {m}</p>',
    '<p><a href="/">{s}</a> {s}.</p>',
    "<p><b>{m}</b></p>",
    "<h2>{s}</h2><p>{l}</p>",
    "<section><h3>{s}</h3><p>{l}</p></section>",
    "<ul><li>{s}</li><li>{m}</li></ul>",
    "<ol><li>{m}</li><li>{s}</li></ol>",
    "<dl><dt>{s}</dt><dd>{m}</dd></dl>",
    "<blockquote>{m}</blockquote>",
    "<blockquote><p>{l}</p></blockquote>",
    "<pre>{m}</pre>",
    "<div>{l}</div>",
    "<figure><figcaption>{m}</figcaption></figure>",
    "<table><tr><th>{s}</th><th>{s}</th></tr><tr><td>{s}</td><td>{m}</td></tr></table>",
)

#: Article elements with attributes: {topic} is an id of arbitrary words, and {style} is a class.
NAMED_ARTICLE_TEMPLATES = (
    "<section{topic}><h2>{s}</h2><p>{l}</p></section>",
    "<section{topic}><p>{l}</p></section>",
    "<section{topic}><h3>{s}</h3><p>{m}</p><p>{l}</p></section>",
    "<h2{topic}>{s}</h2><p>{l}</p>",
    "<p{style}>{l}</p>",
    "<blockquote{style}>{m}</blockquote>",
)

#: {title} and {body} are the main text, and {extra} is embedded boilerplate. {main} is the class or
#: id attribute of the content element, and {wrapper} is that of an enclosing element.
ARTICLE_WRAPPER_TEMPLATES = (
    "<article>{title}{body}{extra}</article>",
    "<article{wrapper}>{title}{body}{extra}</article>",
    "<article{wrapper}>{title}{body}</article>{extra}",
    "<article><header>{title}</header>{extra}{body}</article>",
    "<article><header{main}>{title}</header><div{main}>{body}{extra}</div></article>",
    "<main>{title}{extra}{body}</main>",
    "<main><article{wrapper}>{title}{body}</article>{extra}</main>",
    "<div{wrapper}><article>{title}{body}</article>{extra}</div>",
    "<div{main}>{title}{body}{extra}</div>",
    "<div{wrapper}><div{main}>{title}{body}</div></div>{extra}",
    "<div{wrapper}><div{main}>{title}</div><div>{body}</div></div>{extra}",
    "{title}<div{main}>{body}</div>{extra}",
    '<form id="page"><div{main}>{title}{body}</div>{extra}</form>',
    "<div>{title}{body}</div>{extra}",
    "<section>{title}{body}</section>{extra}",
    "<table><tr><td>{title}{body}</td><td>{extra}</td></tr></table>",
    "{title}{body}{extra}",
)

LINK_TEMPLATES = (
    '<ul><li><a href="/">{s}</a></li><li><a href="/">{s}</a></li><li><a href="/">{s}</a></li></ul>',
    '<a href="/">{s}</a> | <a href="/">{s}</a> | <a href="/">{s}</a>',
    '<h3>{s}</h3><ul><li><a href="/">{m}</a></li><li><a href="/">{m}</a></li></ul>',
)
BOILERPLATE_TEMPLATES = (
    *LINK_TEMPLATES,
    "{s}",
    "{m}",
    "{l}",
    "<p>{m}</p>",
    "<h2>{s}</h2><p>{l}</p><p>{l}</p>",
)

#: Boilerplate identifiable by its tags or links. {comments}, {thread} and {topic} are attributes.
SPECIAL_BOILERPLATE_TEMPLATES = (
    "<section{comments}><h2>{s}</h2><article><p>{l}</p></article></section>",
    "<section{thread}><h2>{s}</h2><p>{l}</p></section>",
    "<section{thread}><p>{l}</p><p>{m}</p></section>",
    "<ol{comments}><li><div>{s}</div><div{main}><p>{l}</p></div></li></ol>",
    f"<section{{topic}}>{LINK_TEMPLATES[2]}</section>",
    "<aside><article><h3>{s}</h3><p>{l}</p></article></aside>",
    "<form><p>{m}</p><label>{s}</label><input></form>",
    "<form>{l}<input></form>",
)
OUTER_BOILERPLATE_TEMPLATES = (
    "<header><h1>{s}</h1><p>{m}</p></header>",
    "<div{header}><h1>{s}</h1></div>",
    "<div>&copy; {m}</div>",
    "<p>&copy; {s}</p>",
    "<div>{m}</div>",
    *(f"<div>{links}</div>" for links in LINK_TEMPLATES),
)
SECTION_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "header": "header",
}


def generate_synthetic_pages(
    num_pages: int, seed: int = 0, namings: Sequence[str] = NAMING_STYLES
) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs."""
    rng = Random(seed)
    random_names = ["".join(rng.choices("bdfgklmnprst", k=7)) for _ in range(8)]
    for _ in range(num_pages):
        yield _PageBuilder(rng, rng.choice(namings), random_names).page()


class _PageBuilder:
    """Builds a synthetic page using a single naming style."""

    def __init__(
        self, rng: Random, naming_style: str, random_names: Sequence[str]
    ) -> None:
        self._rng = rng
        self._naming = naming_style
        self._meaningless = random_names

    def page(self) -> tuple[str, str]:
        """Return the HTML of a new page and its main text."""
        rng = self._rng
        title = self._fill(
            rng.choice(["<h1>{s}</h1>", "<h1>{m}</h1>"] * 2 + ["<h2>{s}</h2>", ""])
        )
        templates = ARTICLE_TEMPLATES + NAMED_ARTICLE_TEMPLATES * rng.choice([0, 1, 8])
        fragments = [
            self._fill(template)
            for template in rng.choices(templates, k=rng.randint(1, 6))
        ]
        main_text = "\n".join(
            block.text for block in parse_leaf_blocks(title + "".join(fragments))
        )
        # Boilerplate within the main text is only identifiable by a conventional class or id name.
        for _ in range(rng.randint(0, 2) if self._naming == "usual" else 0):
            fragments.insert(rng.randint(1, len(fragments)), self._interruption())
        body = "".join(fragments)
        extra = "".join(self._furniture(inside=True) for _ in range(rng.randint(0, 2)))
        article = self._fill(
            rng.choice(ARTICLE_WRAPPER_TEMPLATES), title=title, body=body, extra=extra
        )
        above, below = (
            "".join(self._furniture() for _ in range(rng.randint(0, 3))) for _ in "ab"
        )
        return f"<body>{above}{article}{below}</body>", main_text

    def __getitem__(self, field: str) -> str:
        """Generate a random value for a template field."""
        rng = self._rng
        if field in ("s", "m", "l"):
            num_words = rng.randint(*{"s": (1, 4), "m": (3, 16), "l": (15, 120)}[field])
            words = f"w{rng.randrange(10**4)}" + " lorem" * (num_words - 1)
            return words if field == "s" else f"{words}."
        if field in ("topic", "thread"):
            words = COMMON_CLASS_NAMES[
                rng.choice(TOPIC_SECTIONS) if field == "topic" else "comments"
            ].split()
            return f' id="{rng.choice(words)}-{rng.choice(self._meaningless)}"'
        if field == "style":
            return f' class="{rng.choice(self._meaningless)}"'
        if field == "wrapper":
            return self._name(
                *rng.sample(["main", "main", rng.choice(BOILERPLATE_SECTIONS)], k=2)
            )
        return self._name(field)

    def _furniture(self, inside: bool = False) -> str:
        rng = self._rng
        if rng.random() < 0.3:
            return self._fill(
                rng.choice(
                    SPECIAL_BOILERPLATE_TEMPLATES
                    + (() if inside else OUTER_BOILERPLATE_TEMPLATES)
                )
            )
        section = rng.choice(
            BOILERPLATE_SECTIONS if inside else [*BOILERPLATE_SECTIONS, "header"]
        )
        # Boilerplate can look like article content, distinguishable only by its position or name.
        template = rng.choice(rng.choice([BOILERPLATE_TEMPLATES, ARTICLE_TEMPLATES]))
        content = self._fill(
            template * (rng.randint(1, 6) if section == "comments" else 1)
        )
        if (
            self._naming == "absent"
            and inside
            or section in SECTION_TAGS
            and rng.random() < 0.5
        ):
            tag = SECTION_TAGS.get(section, "aside")
            return f"<{tag}>{content}</{tag}>"
        tag = rng.choice(["div", "div", "div", "section"])
        return f"<{tag}{self._name(section)}>{content}</{tag}>"

    def _interruption(self) -> str:
        tag = self._rng.choice(["div", "p"])
        attribute = self._name(self._rng.choice(BOILERPLATE_SECTIONS))
        return f"<{tag}{attribute}>{self[self._rng.choice('sml')]}</{tag}>"

    def _name(self, *sections: str) -> str:
        if self._naming == "absent":
            return ""
        words = [
            *map(self._word, sections),
            *self._rng.sample(GENERIC_CLASS_NAMES, self._rng.randint(0, 1)),
        ]
        return f' {self._rng.choice(["class", "class", "id"])}="{"-".join(words)}"'

    def _word(self, section: str) -> str:
        use_common_names = self._naming == "usual"
        return self._rng.choice(
            COMMON_CLASS_NAMES[section].split()
            if use_common_names
            else self._meaningless
        )

    def _fill(self, template: str, **overrides: str) -> str:
        return template.format_map(ChainMap(overrides, self))
