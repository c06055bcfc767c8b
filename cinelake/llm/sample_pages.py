"""Made-up pages with known articles, to train the text extraction on.

No labelled pages exist in the corpus. These pages put articles and everything that
surrounds them into the many shapes that sites give them.
"""

from __future__ import annotations

import random

from cinelake.llm.dom import Node, parse

#: Marks the text of articles, so that labels follow from the parsed page itself.
MARK = "⁣"
_BODY = "content article post entry story main body text news page".split()
_SIDE = {
    "nav": "nav menu navbar navigation breadcrumb topbar".split(),
    "header": "header masthead banner site top branding".split(),
    "footer": "footer bottom copyright legal credits".split(),
    "aside": "sidebar related widget aside recommended trending".split(),
    "notice": "cookie notice consent alert message warning".split(),
    "ad": "ad ads advert sponsor promo banner advertisement".split(),
    "form": "form newsletter subscribe signup search login".split(),
    "comments": "comments comment discussion replies respond thread".split(),
}


def _words(r: random.Random, n: int) -> str:
    words = ["".join(r.choices("etaoinshrdlucmfwyp", k=r.randint(2, 9))) for _ in range(n)]
    return " ".join(w + (r.choice(",.") if r.random() < 0.12 else "") for w in words).capitalize() + r.choice([".", ".", "", "!"])


def _side(r: random.Random, kind: str) -> str:
    name = " ".join(r.sample(_SIDE[kind], r.randint(1, 2)))
    attributes = r.choice([f' class="{name}"', f' id="{name.split()[0]}"', f' class="{name}-box x{r.randint(1, 9)}"', ""])
    own = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(kind, "section")
    tag = own if not attributes and kind != "notice" or r.random() < 0.5 else "div"
    if tag in ("div", "section") and not attributes:
        attributes = f' class="{name}"'
    links = "".join(f'<li><a href="/{i}">{_words(r, r.randint(1, 3))}</a></li>' for i in range(r.randint(3, 9)))
    inner = {
        "nav": f"<ul>{links}</ul>",
        "header": f"<a href='/'>{_words(r, 2)}</a><p>{_words(r, r.randint(2, 8))}</p>",
        "footer": f"&copy; {_words(r, r.randint(3, 25))}" + r.choice(["", f"<ul>{links}</ul>"]),
        "aside": f"<h3>{_words(r, 2)}</h3>" + r.choice([f"<ul>{links}</ul>", f"<p>{_words(r, r.randint(5, 40))}</p>"]),
        "form": f"<p>{_words(r, r.randint(2, 15))}</p><label>{_words(r, 1)}</label><input name=q>",
        "comments": f"<h3>{_words(r, 1)}</h3>" + "".join(f"<div class=comment><b>{_words(r, 1)}</b><p>{_words(r, r.randint(3, 60))}</p></div>" for _ in range(r.randint(1, 5))),
    }.get(kind) or r.choice(["{}", "<p>{}</p>"]).format(_words(r, r.randint(3, 30)))
    return f"<{tag}{attributes}>{inner}</{tag}>"


def _article(r: random.Random) -> str:
    title = f"<h1>{MARK}{_words(r, r.randint(3, 12))}</h1>"
    parts = [r.choice([title, f"<header>{title}</header>", ""])]
    for _ in range(r.choice([1, 2, 5, 9, 15])):
        kind = r.random()
        if kind < 0.08:
            parts.append("<ul>" + "".join(f"<li>{MARK}{_words(r, r.randint(2, 20))}</li>" for _ in range(4)) + "</ul>")
        elif kind < 0.16:
            parts.append(f"<h2>{MARK}{_words(r, 4)}</h2>")
        elif kind < 0.22:
            parts.append(f"<blockquote><p>{MARK}{_words(r, r.randint(5, 30))}</p></blockquote>")
        elif kind < 0.28:
            parts.append(_side(r, r.choice(["ad", "aside", "form", "notice"])))
        else:
            parts.append(f"<p>{MARK}{_words(r, r.choice([1, 2, 6, 20, 60, 150]))}" + r.choice(["</p>", "</p>", "<br>"]))
    if r.random() < 0.2:
        parts.append(_side(r, "comments"))
    inner = "".join(parts)
    name = " ".join(r.sample(_BODY, r.randint(1, 2)))
    return r.choice([f"<article>{inner}</article>", f'<main><article class="{name}">{inner}</article></main>', f'<div class="{name}">{inner}</div>', f'<div id="{name.split()[0]}">{inner}</div>', f"<main>{inner}</main>"])


def sample_page(r: random.Random) -> str:
    before = [_side(r, k) for k in ("notice", "header", "nav", "ad", "form") if r.random() < 0.5]
    after = [_side(r, k) for k in ("aside", "comments", "ad", "notice", "form", "nav", "footer") if r.random() < 0.5]
    page = "".join(before) + _article(r) + "".join(after)
    for _ in range(r.randint(0, 2)):
        page = f'<div class="{r.choice(["wrapper", "container", "row", "layout", "page"])}">{page}</div>'
    return f"<html><head><title>{_words(r, 5)}</title></head><body>{page}</body></html>"


def labelled_pages(count: int, seed: int = 5) -> list[tuple[list[Node], list[bool]]]:
    """Parsed pages, and for each node whether it holds text of the article or lies around such text alone."""
    r, found = random.Random(seed), []
    for _ in range(count):
        nodes = parse(sample_page(r))
        marked, others = [0] * len(nodes), [0] * len(nodes)
        for i in range(len(nodes) - 1, -1, -1):
            own = [MARK in text for _, text in nodes[i].blocks]
            marked[i] += sum(own)
            others[i] += len(own) - sum(own)
            if nodes[i].parent >= 0:
                marked[nodes[i].parent] += marked[i]
                others[nodes[i].parent] += others[i]
            nodes[i].blocks = [(place, text.replace(MARK, "")) for place, text in nodes[i].blocks]
        found.append((nodes, [m > 0 and m >= o for m, o in zip(marked, others, strict=True)]))
    return found
