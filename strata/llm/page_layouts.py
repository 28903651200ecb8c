"""Made-up web pages whose main text is known, to train a page reader on.

Each page is put together from parts that sites commonly have. The lists below hold the tags and
the class or id names that such parts go by, and wordings that are typical of them.
"""

from __future__ import annotations

import random
from html import escape
from typing import NamedTuple


class Part(NamedTuple):
    """Tags and names of one kind of page part, and typical wordings in it."""

    tags: str
    names: str
    phrases: str


#: What surrounds an article.
AROUND = {
    "menu": Part(
        "nav ul div menu",
        "nav navbar navigation menu main-menu site-nav breadcrumb breadcrumbs tabs dropdown topnav toc pagination pager skip-link",
        "Home|About us|Contact|News|Sport|Menu|Skip to content|Next page|Previous|Startseite|Über uns|Accueil|Contactez-nous|Inicio|Noticias",
    ),
    "header": Part("header div", "header site-header masthead top-bar branding logo site-title tagline", "The Daily Example|Log in|Sign up|Anmelden|Connexion|Iniciar sesión"),
    "footer": Part(
        "footer div",
        "footer site-footer colophon copyright legal bottom-bar imprint",
        "© 2024 All rights reserved|Privacy policy|Terms of use|Impressum|Datenschutz|Mentions légales|Aviso legal|Powered by",
    ),
    "sidebar": Part(
        "aside div section",
        "sidebar side-bar widget related related-posts recommended more-stories popular trending rail secondary latest-news teaser tag-cloud archive",
        "Related articles|Most read|Read more|You may also like|Lire aussi|Mehr zum Thema|Te puede interesar|Trending now",
    ),
    "notice": Part(
        "div section aside p dialog",
        "cookie cookie-notice cookies consent gdpr notice alert warning banner popup modal overlay privacy-notice paywall message announcement toast",
        "We use cookies to improve your experience|Accept all|This site uses cookies|Wir verwenden Cookies|Nous utilisons des cookies|Usamos cookies|Please enable JavaScript",
    ),
    "advert": Part(
        "div aside ins section p",
        "ad ads advert advertisement adsense ad-slot ad-container sponsored sponsor promo promotion promoted commercial banner-ad dfp outbrain taboola",
        "Advertisement|Sponsored|Buy now|Anzeige|Publicité|Publicidad|Limited offer",
    ),
    "form": Part(
        "form",
        "form search search-form login subscribe newsletter signup contact-form poll survey",
        "Subscribe to our newsletter|Your email|Send|Search|Password|Suchen|Rechercher|Buscar|Submit",
    ),
    "comments": Part(
        "section div ol ul",
        "comments comment comment-list comment-body user-comments replies reply respond discussion disqus responses feedback reactions thread",
        "Leave a reply|Reply|3 comments|Kommentare|Commentaires|Comentarios|Report abuse|says:|wrote:",
    ),
    "share": Part("div ul p", "share social sharing social-links follow buttons print tools", "Share on|Tweet|Follow us|Teilen|Partager|Compartir|Print this page"),
}
#: What holds an article.
ARTICLE = Part(
    "article main div section td",
    "article post entry content story main main-content post-content entry-content article-body story-text body text page-content blog-post hentry copy prose",
    "",
)
#: Wrappers and names that say nothing.
WRAPPERS = "page wrapper container row inner site outer grid col-md-8 clearfix layout app root css-1x2y3z wrap flex".split()


class _Page:
    def __init__(self, rng: random.Random, words: list[str]) -> None:
        self.rng, self.words, self.html, self.labels = rng, words, [], []

    def sentence(self, longest: int) -> str:
        return " ".join(self.rng.choices(self.words, k=self.rng.randint(1, longest))).capitalize() + self.rng.choice([".", ".", ".", "", "!", "?"])

    def prose(self, sentences: int) -> str:
        return " ".join(self.sentence(14) for _ in range(self.rng.randint(1, sentences)))

    def names(self, part: Part, always: bool) -> str:
        """A class or id attribute with a name of the part, maybe among names that say nothing."""
        rng = self.rng
        names = [rng.choice(part.names.split())] if always or rng.random() < 0.5 else []
        names += [self.mute_name() for _ in range(rng.choice([0, 0, 0, 1, 2]))]
        return f' {rng.choice(["class", "class", "id"])}="{" ".join(names)}"' if names else ""

    def mute_name(self) -> str:
        """A name that says nothing: a common one or one that no other page has."""
        return self.rng.choice([self.rng.choice(WRAPPERS), "".join(self.rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))])

    def block(self, tag: str, text: str, wanted: bool, linked: bool = False) -> None:
        text = escape(text)
        inner = f'<a href="#">{text}</a>' if linked else text
        if not linked and self.rng.random() < 0.15:
            inner = f"<{self.rng.choice(['b', 'em', 'span', 'a'])}>{inner}"
        self.html.append(f"<{tag}>{inner}</{tag}>" if self.rng.random() < 0.9 or tag not in ("p", "li") else f"<{tag}>{inner}")
        self.labels.append(wanted)

    def around(self, kind: str) -> None:
        """A part that isn't main text."""
        rng, part = self.rng, AROUND[kind]
        tag = rng.choice(part.tags.split())
        # A plain tag has to be named; a telling one may do without.
        self.html.append(f"<{tag}{self.names(part, tag in ('div', 'section', 'ul', 'ol', 'p', 'ins'))}>")
        if tag == "p" or (kind in ("advert", "footer", "notice", "header") and rng.random() < 0.5):
            self.html.append(escape(rng.choice([rng.choice(part.phrases.split("|")), self.prose(3)])))
            self.labels.append(False)
        else:
            lists = kind in ("menu", "share", "sidebar") or tag in ("ul", "ol")
            for _ in range(rng.randint(1, 7)):
                inner = "li" if lists and rng.random() < 0.8 else rng.choice(["p", "div", "h3", "p"])
                words = rng.choice([rng.choice(part.phrases.split("|")), self.sentence(4), self.sentence(4) if lists else self.prose(6)])
                if kind == "comments" and rng.random() < 0.3:
                    self.html.append("<article>")
                    self.block("p", self.prose(6), False)
                    self.html.append("</article>")
                self.block(inner, words, False, linked=lists and rng.random() < 0.8)
        self.html.append(f"</{tag}>")

    def article(self) -> None:
        rng = self.rng
        tag = rng.choice(ARTICLE.tags.split())
        self.html.append("<table><tr>" if tag == "td" else "")
        self.html.append(f"<{tag}{self.names(ARTICLE, tag in ('div', 'section', 'td'))}>")
        if rng.random() < 0.8:
            head = rng.random() < 0.2
            self.html.append("<header>" if head else "")
            self.block("h1", self.sentence(12), True)
            self.html.append("</header>" if head else "")
        inner = rng.random() < 0.2
        self.html.append(f"<div{self.names(ARTICLE, True)}>" if inner else "")
        for _ in range(rng.choice([1, 2, 3, 5, 8, 14])):
            draw = rng.random()
            if draw < 0.1:
                self.around(rng.choice(["advert", "sidebar", "share", "form", "notice", "menu"]))
            elif draw < 0.2:
                self.html.append("<ul>")
                for _ in range(rng.randint(1, 5)):
                    self.block("li", self.sentence(10), True)
                self.html.append("</ul>")
            else:
                self.block(rng.choice(["p"] * 12 + ["h2", "h3", "blockquote", "div", "pre", "figcaption"]), self.prose(rng.choice([1, 4, 12])), True)
        self.html.append("</div>" if inner else "")
        if rng.random() < 0.15:
            self.around(rng.choice(["comments", "share", "sidebar"]))
        self.html.append(f"</{tag}>")
        self.html.append("</tr></table>" if tag == "td" else "")


def made_up_page(rng: random.Random, words: list[str]) -> tuple[str, list[bool]]:
    """A page, and for each of its text blocks whether it is main text."""
    page = _Page(rng, words)
    wrapped = rng.random() < 0.5
    page.html.append(f'<body><div class="{page.mute_name()}">' if wrapped else "<body>")
    for kind in rng.sample(["header", "menu", "notice", "advert", "sidebar", "form"], k=rng.randint(0, 4)):
        page.around(kind)
    if rng.random() < 0.97:
        page.article()
    for kind in rng.sample(["comments", "sidebar", "footer", "advert", "menu", "form", "share", "notice"], k=rng.randint(0, 5)):
        page.around(kind)
    page.html.append("</div>" if wrapped else "")
    return "".join(page.html), page.labels
