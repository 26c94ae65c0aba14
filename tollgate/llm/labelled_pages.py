"""Web pages with known main text, put together from common page parts to train on."""

from __future__ import annotations

import random

WORDS = ("time year people way day man thing woman life child world school state family student group country "
         "problem hand part place case week company system program question work government number night point "
         "home water room mother area money story fact month lot right study book eye job word business").split()
MAIN = "\x02"  # marks a text as main text until the tree is read

# Parts around or inside the article, with the text that they hold: l for a list of links, s for
# sentences, w for a few words.
PARTS = (
    "<nav>l</nav>", '<div class="menu">l</div>', '<ul id="navigation">l</ul>', "<header><h1>w</h1>l</header>",
    '<div id="header"><p>w</p></div>', "<footer><p>w</p>l</footer>", "<footer>s</footer>", '<div class="footer">s</div>',
    "<aside><h3>w</h3>l</aside>", "<aside><p>s</p></aside>", '<div class="sidebar"><h3>w</h3><p>s</p>l</div>',
    '<div class="ad">s</div>', '<div class="ad-banner"><p>s</p></div>', '<div class="advert sponsored">w</div>',
    '<div class="cookie-notice"><p>s</p><button>w</button></div>', '<div role="alert" class="notice">s</div>',
    "<form><label>w</label><button>w</button></form>", '<div class="newsletter"><p>s</p><form><label>w</label></form></div>',
    '<div class="related"><h2>w</h2>l</div>', '<div class="share">l</div>')
COMMENTS = ('<section id="comments"><h2>w</h2><article class="comment"><p>s</p></article>'
            '<article class="comment"><p>s</p><p>s</p></article></section>',
            '<div class="comments"><h3>w</h3><div class="comment"><p>w</p><p>s</p></div><p>s</p></div>')
# Where the article stands; x is its content.
FRAMES = ("<article>x</article>", "<main><article>x</article></main>", '<div class="content">x</div>',
          '<div id="main"><div class="post-body">x</div></div>', '<main>x</main>', '<section class="entry">x</section>',
          '<div class="article-text">x</div>', "<table><tr><td>x</td></tr></table>", "<div>x</div>")


def words(rng: random.Random, least: int, most: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randrange(least, most))).capitalize()


def sentences(rng: random.Random, most: int) -> str:
    return " ".join(words(rng, 2, 18) + "." for _ in range(rng.randrange(1, most)))


def fill(part: str, rng: random.Random) -> str:
    """A part with words in place of its marks."""
    links = "".join(f'<li><a href="/x">{words(rng, 1, 4)}</a></li>' for _ in range(rng.randrange(2, 9)))
    shown = {">l": lambda: f"><ul>{links}</ul>", ">s": lambda: ">" + sentences(rng, 4), ">w": lambda: ">" + words(rng, 1, 6)}
    for mark, text in shown.items():
        while f"{mark}<" in part:
            part = part.replace(f"{mark}<", text() + "<", 1)
    return part


def main_parts(rng: random.Random) -> list[str]:
    """Heading, paragraphs and now and then a list, a quotation, a table or subheadings."""
    parts = [f"<h1>{MAIN}{words(rng, 1, 9)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randrange(1, 12)):
        kind = rng.random()
        text = MAIN + (sentences(rng, 9) if rng.random() < 0.85 else words(rng, 1, 4))
        if kind < 0.8:
            parts.append(f"<p>{text}</p>")
        elif kind < 0.87:
            parts.append(f"<h2>{MAIN}{words(rng, 1, 6)}</h2><p>{text}</p>")
        elif kind < 0.94:
            parts.append("<ul>" + "".join(f"<li>{MAIN}{sentences(rng, 3)}</li>" for _ in range(3)) + "</ul>")
        else:
            parts.append(f"<blockquote><p>{text}</p></blockquote>")
    return parts


def labelled_page(rng: random.Random) -> str:
    """A page whose main texts begin with ``MAIN``."""
    inside = main_parts(rng)
    if rng.random() < 0.25:
        inside.insert(rng.randrange(len(inside) + 1), fill(rng.choice(PARTS[8:]), rng))
    before = [fill(part, rng) for part in rng.sample(PARTS, rng.randrange(1, 4))]
    after = [fill(part, rng) for part in rng.sample(PARTS, rng.randrange(1, 4))]
    if rng.random() < 0.4:
        after.insert(0, fill(rng.choice(COMMENTS), rng))
    article = rng.choice(FRAMES).replace("x</", "".join(inside) + "</", 1)
    return "<html><body>" + "".join([*before, article, *after]) + "</body></html>"
