"""Parse an HTML page into containers with generalised paths, content scores and text."""

import html
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

# Tag categories, based on the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_CONTAINER_TAGS = {"main", "article", "section", "div", "td"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LIST_TAGS = {"ul", "ol", "dl", "table"}
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu"}
_NON_TEXT_TAGS = set(
    "audio button canvas dialog iframe noscript object select svg template video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS | _LIST_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address blockquote caption center dd details dt fieldset figcaption figure".split()
)
_BLOCK_TAGS |= set("hgroup hr li p pre summary tbody tfoot th thead tr".split())
# Maps an open element to the start tags that implicitly close it. Any block closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate indicators in a class, id or role. Words must match exactly, while stems can also
# match part of a longer word.
_BOILERPLATE_WORDS = set(
    """ad ads alert aside complementary contentinfo copyright dialog disclaimer discussion foot gdpr
    header masthead modal navigation pager pagination promo rail recommended related replies reply
    respond responses share sharing side signup social toolbar topbar trending""".split()
)
_BOILERPLATE_STEMS = re.compile(
    "^ad(box|slot|sby|unit)|advert|banner|breadcrumb|comment(?!ar)|consent|cookie|footer|menu"
    "|nav(bar)?$|newsletter|notice|popup|sidebar|sponsor|subscribe(?!r)"
)
# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(readers?'? )?(comments?|replies|kommentare?|commentaires?|comentarios?)[\W\d]*+",
    re.IGNORECASE,
)
_ARTICLE_PATH_SEGMENT = re.compile(r"^article|[.#](article|entry|post|story)(?=[.#]|$)")
# Names with these prefixes, such as has-sidebar, describe an element's context, not the element.
_MODIFIERS = {"has", "no", "with", "without", "tag", "category"}
_SEPARATORS = " \t\n\r\f\xa0|·•»›/,-"

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
        | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

# Only this fraction of a container's score propagates to its parent, favouring the innermost one.
_PARENT_SCORE_WEIGHT = 0.5
_ARTICLE_BONUS = 3


class Element:
    """An HTML element with statistics aggregated over its subtree.

    ``block`` and ``container`` are the nearest ancestor-or-self of each kind, and ``marks`` holds
    boilerplate indicators. Text lengths count non-link characters: ``text`` excludes headings,
    ``prose`` is the part that passes filtering, and ``score`` favours directly contained text.
    ``titles`` counts ``h1`` and ``main`` elements, and ``start`` is the element's text offset.
    """

    def __init__(
        self, parent: "Element | None", tag: str, raw_attrs: str = "", start: int = 0
    ):
        attr_pairs = (
            _ATTRIBUTE.findall(raw_attrs)
            if _RELEVANT_ATTRIBUTE.search(raw_attrs)
            else ()
        )
        attrs = {name.lower(): value.strip("\"'") for name, value in attr_pairs}
        self.parent = parent
        self.tag = tag
        self.start = start
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.container = (
            self if parent is None or tag in _CONTAINER_TAGS else parent.container
        )
        self.in_link = (
            "href" in raw_attrs.lower() if tag == "a" else parent and parent.in_link
        )
        self.dropped = tag in _NON_TEXT_TAGS or bool(attrs) and _is_hidden(attrs)
        self.marks = {tag} & _BOILERPLATE_TAGS
        if attrs and self.block.tag != "pre":
            self.marks |= _find_boilerplate_words(attrs)
        if self.container is self:
            self.step = tag + _generalised_names(attrs)
            parent_hash = parent.container.path_hash if parent else 0
            self.path_hash = zlib.crc32(f"/{self.step}".encode(), parent_hash)
        self.own_text = self.own_links = self.text = self.prose = self.score = 0
        self.links = int(tag == "a")
        self.titles = int(tag in ("h1", "main"))
        self.is_article = self.container is self and bool(
            _ARTICLE_PATH_SEGMENT.search(self.step)
        )
        self.in_article = (
            self.is_article or tag == "main" or parent and parent.in_article
        )

    @property
    def is_titled_article(self) -> bool:
        """Whether this container is an article with its own title and prose."""
        return bool(self.is_article and self.titles and self.prose)

    @property
    def is_nameless(self) -> bool:
        """Whether this container is a generic ``div`` or ``td`` with no identifying class or id."""
        return self.step in ("div", "td")

    @property
    def path(self) -> str:
        """The path of container tags and classes from the root, with numbers as wildcards."""
        segments, container = [], self
        while container:
            segments.append(f"/{container.step}")
            container = container.parent and container.parent.container
        return "".join(reversed(segments))


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))


def _find_boilerplate_words(attrs: dict[str, str]) -> set[str]:
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    tokenised = ([word.lower() for word in _NAME_WORD.findall(name)] for name in names)
    candidates = (
        w.rstrip(string.digits)
        for words in tokenised
        for w in words
        if words[0] not in _MODIFIERS
    )
    return {
        word
        for word in candidates
        if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(word)
    }


def _generalised_names(attrs: dict[str, str]) -> str:
    classes = attrs.get("class", "").split()
    names = [f".{name}" for name in classes if name.split("-")[0] not in _MODIFIERS]
    names = names or [f"#{name}" for name in attrs.get("id", "").split()]
    return "".join(
        sorted({re.sub(r"(?<![a-z\d])\d+|\d{3,}", "*", name.lower()) for name in names})
    )


class Page:
    """An HTML page parsed in a single pass, in linear time and memory for any input."""

    def __init__(self, markup: str):
        self._elements = [Element(None, "body")]
        self._pieces: list[tuple[Element, str]] = []
        self._length = 0
        self._announced: set[Element] = set()
        self._read(markup)
        self._mark_threads()
        self._drop_furniture()
        self._score()
        self._containers = [
            e for e in self._elements if e.container is e and not e.dropped
        ]

    def best(self) -> Element | None:
        """Return the container with the highest content score, or None if all scores are zero."""
        best = max(self._containers, key=_content_score)
        return best if best.score else None

    def at(self, path: str) -> list[Element]:
        """Return the containers at ``path``; if nameless, only the best one and its siblings."""
        path_hash = zlib.crc32(path.encode())
        matches = [
            container
            for container in self._containers
            if container.path_hash == path_hash
        ]
        return (
            self.run_of(max(matches, key=_content_score))
            if matches and matches[0].is_nameless
            else matches
        )

    def run_of(self, container: Element) -> list[Element]:
        """Return ``container`` and, if it is nameless, its siblings with the same path segment.

        Leading and trailing siblings without prose are excluded.
        """
        if not container.is_nameless:
            return [container]
        candidates = (
            other for other in self._containers if other.step == container.step
        )
        siblings = [
            other
            for other in candidates
            if other.parent.container is container.parent.container
        ]
        content_indices = [
            i for i, other in enumerate(siblings) if other.prose or other is container
        ]
        return siblings[content_indices[0] : content_indices[-1] + 1]

    def siblings(self, containers: list[Element]) -> dict[Element, str]:
        """Map each nameless container with prose to its text, excluding the top-scoring one."""
        best = max(containers, key=_content_score, default=None)
        buffers = {
            c: [] for c in containers if c.is_nameless and c.prose and c is not best
        }
        if not buffers:
            return {}
        buffer_by_element = dict(buffers)
        current_buffer = None
        for element in self._elements:
            if element.parent in buffer_by_element and not element.dropped:
                buffer_by_element[element] = buffer_by_element[element.parent]
        for element, text in self._pieces:
            current_buffer = (
                buffer_by_element.get(element) if element else current_buffer
            )
            if current_buffer is not None:
                current_buffer.append(text)
        return {
            c: " ".join("".join(fragments).split()) for c, fragments in buffers.items()
        }

    def text_of(
        self, containers: Iterable[Element], excluded_hashes: Collection[int] = ()
    ) -> str:
        """Return the text of ``containers`` in document order, with whitespace normalised.

        Text directly inside a container whose path hash is in ``excluded_hashes`` is omitted.
        """
        fragments = (
            text
            for element, text in self._within(containers)
            if element is None or element.container.path_hash not in excluded_hashes
        )
        return " ".join("".join(fragments).split())

    def insets(self, containers: list[Element]) -> dict[int, str]:
        """Map each path hash nested under ``containers`` to its direct text, excluding headings."""
        words_by_path = defaultdict(list)
        for element, text in self._within(containers):
            if element and element.block.tag not in _HEADING_TAGS:
                words_by_path[element.container.path_hash] += text.split()
        root_paths = {container.path_hash for container in containers}
        return {
            path: " ".join(words)
            for path, words in words_by_path.items()
            if words and path not in root_paths
        }

    def _within(
        self, containers: Iterable[Element]
    ) -> Iterator[tuple[Element | None, str]]:
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.dropped:
                included.add(element)
        return (
            fragment
            for fragment in self._pieces
            if fragment[0] is None or fragment[0] in included
        )

    def _read(self, markup: str) -> None:
        stack = self._elements[:1]
        depths = defaultdict(list)

        def close_tag(tag: str) -> None:
            for _ in range(len(stack) - depths[tag][-1]):
                depths[stack.pop().tag].pop()

        parts = _MARKUP.split(markup.removeprefix("\ufeff"))
        self._add_text(stack[-1], parts[0])
        for closing_slash, tag, raw_attrs, text in zip(
            *(parts[start::5] for start in range(2, 6))
        ):
            tag = (tag or "").lower()
            if tag in _BLOCK_TAGS or tag == "br":
                self._pieces.append((None, " "))
            if closing_slash:
                # The end tag of a misnested inline element does not close blocks opened inside it.
                open_element = stack[depths[tag][-1]] if depths[tag] else None
                if open_element and (
                    open_element.block in (open_element, stack[-1].block)
                    or _is_non_content(open_element)
                ):
                    close_tag(tag)
            elif tag and tag not in _DOCUMENT_TAGS:
                while (
                    tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].block.tag, ())
                    and not stack[-1].dropped
                ):
                    close_tag(stack[-1].block.tag)
                if tag not in _VOID_TAGS and not (
                    tag in _NON_TEXT_TAGS and raw_attrs.endswith("/")
                ):
                    depths[tag].append(len(stack))
                    stack.append(Element(stack[-1], tag, raw_attrs, self._length))
                    self._elements.append(stack[-1])
            if text:
                self._add_text(stack[-1], text)

    def _add_text(self, element: Element, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        self._pieces.append((element, text))
        is_leading_heading = (
            element.block.tag in _HEADING_TAGS
            and element.container.start == self._length
        )
        if (
            is_leading_heading
            and element.block.tag != "h1"
            and _COMMENTS_HEADING.fullmatch(text)
        ):
            self._announced.add(element.container)
        n_chars = len(text.strip(_SEPARATORS))
        self._length += n_chars
        if element.in_link:
            element.own_links += n_chars
        else:
            element.own_text += n_chars

    def _mark_threads(self) -> None:
        """Flag comment threads: a heading like "3 comments" followed only by nested entries.

        A container with direct paragraphs is a section about comments, so it is not flagged.
        """
        comment_threads = set(self._announced)
        for element in self._elements if comment_threads else ():
            block = element.block
            container = element.container
            is_direct_text = (
                container in (block, block.parent) and block.tag not in _HEADING_TAGS
            )
            if element.own_text and is_direct_text and not block.marks:
                comment_threads.discard(container)
        for container in comment_threads:
            container.marks.add("comments")

    def _drop_furniture(self) -> None:
        root, *descendants = self._elements
        for element in reversed(self._elements):
            element.text += element.own_text * (element.block.tag not in _HEADING_TAGS)
            if parent := element.parent:
                parent.text += element.text
                parent.titles += element.titles
        for element in descendants:
            element.dropped |= element.parent.dropped or _is_boilerplate(element, root)

    def _score(self) -> None:
        """Aggregate prose scores bottom-up and drop menus (groups of links with no prose)."""
        child_scores = defaultdict(float)
        for element in reversed(self._elements):
            parent = element.parent
            container = element.container
            if element.dropped:
                continue
            if element.block is not element:
                parent.own_text += element.own_text
                parent.own_links += element.own_links
            elif element.tag in _HEADING_TAGS:
                container.score += element.own_text
                container.is_article |= (
                    element.tag == "h1" and container.parent is not None
                )
            elif 4 * element.own_text > element.own_links:
                container.score += element.own_text
                element.prose += element.own_text
            if container is element:
                element.score += child_scores[element] * (
                    1 if element.is_article else _PARENT_SCORE_WEIGHT
                )
            if parent:
                parent.prose += element.prose
                parent.links += element.links
                is_group = container is element or element.tag in _LIST_TAGS
                has_only_links = element.links > 1 and not (
                    element.prose or element.titles
                )
                element.dropped = is_group and has_only_links
                child_scores[parent.container] += element.score * (not element.dropped)


def _is_boilerplate(element: Element, root: Element) -> bool:
    if element.marks == {"header"}:
        return not (element.in_article or element.tag in _HEADING_TAGS)
    # An element with the title and most of the text is an article wrapper, regardless of its name.
    has_title = element.titles or element.is_article and not root.titles
    return bool(element.marks) and not (has_title and 2 * element.text > root.text)


def _is_non_content(element: Element) -> bool:
    return element.dropped or element.tag == "a" or bool(element.marks)


def _content_score(container: Element) -> float:
    return container.score * (
        _ARTICLE_BONUS if container.is_article and container.prose else 1
    )
