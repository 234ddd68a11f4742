"""A small bundled dataset of labelled pages for training the default extractor."""

import random
import re
from importlib import resources

from boletim.llm.html_blocks import BLOCK_SEPARATOR, extract_text_blocks

N_LAYOUTS = 1000
PAGE_BREAK = "<!-- page -->"

_MAIN_TEXT_MARKER = "¶"
_KIND_PATTERN = re.compile(r"^<!-- (\w+) -->$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\[(\w+)(\*?)\]|\{(\d+)-(\d+)\}")
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)=(?:"[^"]*"|'[^']*'|[^\s>]*)"""
)
_SEMANTIC_TAGS = re.compile(r"(</?)(?:article|aside|footer|header|main|nav|section)\b")


def load_bundled_examples(
    n_layouts: int = N_LAYOUTS, seed: int = 0
) -> list[tuple[str, str]]:
    """Return (HTML, main text) pairs for the hand-labelled pages and ``n_layouts`` pages generated from templates.

    Half of the generated pages also get a :func:`stripped` copy, so the tree cannot rely on markup hints.
    """
    _, *sections = _KIND_PATTERN.split(_read_resource("page_parts.html"))
    templates = {
        kind: lines.strip().splitlines()
        for kind, lines in zip(sections[::2], sections[1::2])
    }
    rng = random.Random(seed)

    def expand(placeholder: re.Match) -> str:
        kind, is_repeated, min_words, max_words = placeholder.groups()
        if kind:
            return _PLACEHOLDER_PATTERN.sub(
                expand,
                "".join(
                    rng.choices(
                        templates[kind], k=rng.randrange(4) if is_repeated else 1
                    )
                ),
            )
        n_words = round(
            int(min_words) + (int(max_words) - int(min_words)) * rng.random() ** 2
        )
        return " ".join([f"w{rng.getrandbits(24):x}"] * n_words)

    examples = [
        unmarked(
            _PLACEHOLDER_PATTERN.sub(
                expand, templates["page"][i % len(templates["page"])]
            )
        )
        for i in range(n_layouts)
    ]
    examples += [
        (stripped(html), text) for html, text in rng.sample(examples, n_layouts // 2)
    ]
    return examples + [
        unmarked(page)
        for page in _read_resource("labelled_pages.html").split(PAGE_BREAK)[1:]
    ]


def unmarked(page: str) -> tuple[str, str]:
    """Return the HTML and main text, without markers, of a page whose main content blocks are marked with a pilcrow."""
    main_text = BLOCK_SEPARATOR.join(
        block.text
        for block in extract_text_blocks(page)
        if _MAIN_TEXT_MARKER in block.text
    )
    return page.replace(_MAIN_TEXT_MARKER, ""), main_text.replace(_MAIN_TEXT_MARKER, "")


def stripped(html: str) -> str:
    """Remove class, id, role and itemprop attributes, and replace semantic tags with ``div``."""
    return _SEMANTIC_TAGS.sub(r"\1div", _HINT_ATTRIBUTE_PATTERN.sub("", html))


def _read_resource(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
